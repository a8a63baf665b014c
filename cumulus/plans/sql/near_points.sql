WITH e AS (SELECT DISTINCT ON (event_id) * FROM plot_events ORDER BY event_id),
     ev AS (SELECT * FROM e WHERE action IN ('click', 'dblclick', 'hover') AND x IS NOT NULL AND y IS NOT NULL),
     pr AS (SELECT ev.event_id, ev.session_id, ev.action, p.point_id,
                   sqrt(((p.x - ev.x) / 0.007) * ((p.x - ev.x) / 0.007)
                        + ((p.y - ev.y) / 0.06) * ((p.y - ev.y) / 0.06)) AS distance
            FROM ev JOIN plot_points p ON p.plot_id = ev.plot_id
            WHERE p.x IS NOT NULL AND p.y IS NOT NULL)
SELECT event_id, session_id, action, point_id, distance,
       CAST(row_number() OVER (PARTITION BY event_id ORDER BY distance, point_id) AS INTEGER) AS rank
FROM pr WHERE distance <= 5
