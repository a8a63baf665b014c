WITH e AS (SELECT DISTINCT ON (event_id) * FROM plot_events ORDER BY event_id),
     lh AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, event_id DESC) AS rn
                           FROM e WHERE action = 'hover') WHERE rn = 1),
     pr AS (SELECT lh.event_id, p.point_id,
                   sqrt(((p.x - lh.x) / 0.007) * ((p.x - lh.x) / 0.007)
                        + ((p.y - lh.y) / 0.06) * ((p.y - lh.y) / 0.06)) AS distance
            FROM lh JOIN plot_points p ON p.plot_id = lh.plot_id
            WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND lh.x IS NOT NULL AND lh.y IS NOT NULL),
     nr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY distance, point_id) AS rk
                           FROM pr WHERE distance <= 5) WHERE rk = 1)
SELECT lh.session_id, lh.plot_id, lh.event_id AS hover_event_id, lh.x AS hover_x, lh.y AS hover_y,
       nr.point_id, nr.distance
FROM lh LEFT JOIN nr ON nr.event_id = lh.event_id
