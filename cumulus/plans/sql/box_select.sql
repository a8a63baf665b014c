WITH e AS (SELECT DISTINCT ON (event_id) * FROM plot_events ORDER BY event_id),
     b AS (SELECT event_id, session_id, plot_id, least(x, x2) AS x0, greatest(x, x2) AS x1,
                  least(y, y2) AS y0, greatest(y, y2) AS y1
           FROM e WHERE action = 'brush' AND x IS NOT NULL AND y IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL)
SELECT b.event_id, b.session_id, p.point_id
FROM b JOIN plot_points p ON p.plot_id = b.plot_id
 AND p.x BETWEEN b.x0 AND b.x1 AND p.y BETWEEN b.y0 AND b.y1
