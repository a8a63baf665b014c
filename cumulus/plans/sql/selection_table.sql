WITH e AS (SELECT DISTINCT ON (event_id) * FROM plot_events ORDER BY event_id),
     lb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, event_id DESC) AS rn
                           FROM e WHERE action = 'brush') WHERE rn = 1),
     lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, event_id DESC) AS rn
                           FROM e WHERE action IN ('click', 'dblclick')) WHERE rn = 1),
     lc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, event_id DESC) AS rn
                           FROM e WHERE action = 'click') WHERE rn = 1),
     ab AS (SELECT lb.* FROM lb LEFT JOIN lp ON lp.session_id = lb.session_id
            WHERE lp.session_id IS NULL OR lb.ts > lp.ts OR (lb.ts = lp.ts AND lb.event_id > lp.event_id)),
     brush_rows AS (SELECT ab.session_id, 'brush' AS source, p.point_id, CAST(NULL AS INTEGER) AS rank
                    FROM ab JOIN plot_points p ON p.plot_id = ab.plot_id
                     AND ab.x IS NOT NULL AND ab.y IS NOT NULL AND ab.x2 IS NOT NULL AND ab.y2 IS NOT NULL
                     AND p.x BETWEEN least(ab.x, ab.x2) AND greatest(ab.x, ab.x2)
                     AND p.y BETWEEN least(ab.y, ab.y2) AND greatest(ab.y, ab.y2)),
     pr AS (SELECT lc.session_id, p.point_id,
                   sqrt(((p.x - lc.x) / 0.007) * ((p.x - lc.x) / 0.007)
                        + ((p.y - lc.y) / 0.06) * ((p.y - lc.y) / 0.06)) AS distance
            FROM lc JOIN plot_points p ON p.plot_id = lc.plot_id
            WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND lc.x IS NOT NULL AND lc.y IS NOT NULL),
     click_rows AS (SELECT session_id, 'click' AS source, point_id,
                           CAST(row_number() OVER (PARTITION BY session_id ORDER BY distance, point_id) AS INTEGER) AS rank
                    FROM pr WHERE distance <= 5)
SELECT * FROM brush_rows UNION ALL SELECT * FROM click_rows
