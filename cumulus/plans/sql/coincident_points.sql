WITH e AS (SELECT DISTINCT ON (event_id) * FROM plot_events ORDER BY event_id),
     ev AS (SELECT * FROM e WHERE action IN ('click', 'dblclick') AND x IS NOT NULL AND y IS NOT NULL),
     pr AS (SELECT ev.event_id, ev.session_id, ev.action, ev.plot_id, p.point_id, p.x AS px, p.y AS py,
                   sqrt(((p.x - ev.x) / 0.007) * ((p.x - ev.x) / 0.007)
                        + ((p.y - ev.y) / 0.06) * ((p.y - ev.y) / 0.06)) AS distance
            FROM ev JOIN plot_points p ON p.plot_id = ev.plot_id
            WHERE p.x IS NOT NULL AND p.y IS NOT NULL),
     pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY distance, point_id) AS rk
                             FROM pr WHERE distance <= 5) WHERE rk = 1)
SELECT pick.event_id, pick.session_id, pick.action, p.point_id
FROM pick JOIN plot_points p ON p.plot_id = pick.plot_id AND p.x = pick.px AND p.y = pick.py
