WITH c AS (SELECT DISTINCT province_state, country_region, lat, lon, greatest(*COLUMNS('^d[0-9]{8}$')) AS v FROM confirmed_wide),
     d AS (SELECT DISTINCT province_state, country_region, lat, lon, greatest(*COLUMNS('^d[0-9]{8}$')) AS v FROM deaths_wide),
     r AS (SELECT DISTINCT province_state, country_region, lat, lon, greatest(*COLUMNS('^d[0-9]{8}$')) AS v FROM recovered_wide),
     f AS (SELECT 'c' AS file, * FROM c UNION ALL SELECT 'd', * FROM d UNION ALL SELECT 'r', * FROM r),
     g AS (SELECT province_state, country_region, lat, lon, bool_or(file = 'c') AS in_confirmed, bool_or(file = 'd') AS in_deaths,
                  bool_or(file = 'r') AS in_recovered, max(v) FILTER (file = 'c') AS max_confirmed,
                  max(v) FILTER (file = 'd') AS max_deaths, max(v) FILTER (file = 'r') AS max_recovered
           FROM f GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM f WHERE f.country_region = g.country_region AND f.province_state IS NOT DISTINCT FROM g.province_state
                  AND ((f.file = 'c' AND NOT in_confirmed) OR (f.file = 'd' AND NOT in_deaths)
                       OR (f.file = 'r' AND NOT in_recovered))) AS moved
FROM g WHERE NOT (in_confirmed AND in_deaths AND in_recovered)
