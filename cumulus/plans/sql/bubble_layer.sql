WITH fx AS (SELECT DISTINCT fix_set, match_value, new_value FROM name_fixes),
     pan AS (SELECT p.province_state, coalesce(f.new_value, p.country_region) AS country_region, p.lat, p.lon,
                    p.date, p.confirmed, p.deaths, p.recovered
             FROM panel p LEFT JOIN fx f ON f.fix_set = 'promote_territory' AND f.match_value = p.province_state),
     atday AS (SELECT * FROM pan WHERE date = (SELECT max(date) FROM pan)),
     bef AS (SELECT country_region, province_state, max(recovered) AS m FROM pan
             WHERE date < (SELECT max(date) FROM pan) GROUP BY 1, 2),
     r AS (SELECT concat_ws(', ', a.country_region, a.province_state) AS label, a.country_region,
                  a.province_state, a.lat, a.lon, a.confirmed, a.deaths, CAST(coalesce(b.m, 0) AS BIGINT) AS recovered
           FROM atday a LEFT JOIN bef b ON b.country_region = a.country_region
                                    AND b.province_state IS NOT DISTINCT FROM a.province_state
           WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL),
     e AS (SELECT quantile_cont(confirmed, [0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1]) AS q FROM r),
     s AS (SELECT r.*, CASE WHEN confirmed IS NULL THEN NULL
                            WHEN len(list_distinct(q)) < 9 THEN 0.5
                            ELSE (1 + len(list_filter(q[2:8], lambda v: v < confirmed))) / 8.0 END AS marker_size
           FROM r, e)
SELECT label, country_region, province_state, lat, lon, confirmed, deaths, recovered, marker_size,
       marker_size * 12 AS radius
FROM s
