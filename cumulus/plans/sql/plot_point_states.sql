-- Every session x every point of its plot, with the selection and hover of the session.
WITH sel AS (WITH e AS (SELECT DISTINCT ON (event_id) * FROM plot_events ORDER BY event_id),
     ev AS (SELECT * FROM e WHERE action IN ('click', 'dblclick') AND x IS NOT NULL AND y IS NOT NULL),
     pr AS (SELECT ev.event_id, ev.session_id, ev.action, ev.plot_id, ev.ts, p.point_id, p.x AS px, p.y AS py,
                   sqrt(((p.x - ev.x) / 0.007) * ((p.x - ev.x) / 0.007)
                        + ((p.y - ev.y) / 0.06) * ((p.y - ev.y) / 0.06)) AS distance
            FROM ev JOIN plot_points p ON p.plot_id = ev.plot_id
            WHERE p.x IS NOT NULL AND p.y IS NOT NULL),
     pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY distance, point_id) AS rk
                             FROM pr WHERE distance <= 5) WHERE rk = 1),
     b AS (SELECT event_id, session_id, plot_id, ts, least(x, x2) AS x0, greatest(x, x2) AS x1,
                  least(y, y2) AS y0, greatest(y, y2) AS y1
           FROM e WHERE action = 'brush' AND x IS NOT NULL AND y IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL),
     eff AS (SELECT pick.session_id, pick.plot_id, p.point_id, pick.ts, pick.event_id, pick.action = 'click' AS sel
             FROM pick JOIN plot_points p ON p.plot_id = pick.plot_id AND p.x = pick.px AND p.y = pick.py
             UNION ALL
             SELECT b.session_id, b.plot_id, p.point_id, b.ts, b.event_id, true
             FROM b JOIN plot_points p ON p.plot_id = b.plot_id
              AND p.x BETWEEN b.x0 AND b.x1 AND p.y BETWEEN b.y0 AND b.y1),
     last AS (SELECT *, row_number() OVER (PARTITION BY session_id, point_id ORDER BY ts DESC, event_id DESC) AS rn
              FROM eff)
SELECT session_id, plot_id, point_id, ts AS selected_at FROM last WHERE rn = 1 AND sel),
     hov AS (WITH e AS (SELECT DISTINCT ON (event_id) * FROM plot_events ORDER BY event_id),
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
FROM lh LEFT JOIN nr ON nr.event_id = lh.event_id),
     sessions AS (SELECT DISTINCT session_id, plot_id FROM plot_events),
     hp AS (SELECT hov.session_id, p.x AS hx, p.y AS hy FROM hov JOIN plot_points p ON p.point_id = hov.point_id),
     st AS (SELECT s.session_id, s.plot_id, p.point_id, sel.point_id IS NOT NULL AS selected,
                   coalesce(p.x = hp.hx AND p.y = hp.hy, false) AS hovered
            FROM sessions s JOIN plot_points p ON p.plot_id = s.plot_id
            LEFT JOIN sel ON sel.session_id = s.session_id AND sel.point_id = p.point_id
            LEFT JOIN hp ON hp.session_id = s.session_id)
SELECT session_id, plot_id, point_id, selected, hovered,
       CASE WHEN hovered THEN 'hover' WHEN selected THEN 'selected' ELSE 'default' END AS colour
FROM st
