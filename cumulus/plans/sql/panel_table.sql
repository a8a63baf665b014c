-- The long panel: one row per distinct confirmed region row and day column; deaths and
-- recovered from the row of their own file with the same region (NULL equal to NULL) and day.
-- Empty cells are kept by mapping them to a sentinel around UNPIVOT.
WITH c AS (SELECT DISTINCT province_state, country_region, lat, lon,
                  coalesce(COLUMNS('^d[0-9]{8}$'), -9223372036854775808) FROM confirmed_wide),
     d AS (SELECT DISTINCT province_state, country_region, lat, lon,
                  coalesce(COLUMNS('^d[0-9]{8}$'), -9223372036854775808) FROM deaths_wide),
     r AS (SELECT DISTINCT province_state, country_region, lat, lon,
                  coalesce(COLUMNS('^d[0-9]{8}$'), -9223372036854775808) FROM recovered_wide),
     cl AS (UNPIVOT c ON COLUMNS('^d[0-9]{8}$') INTO NAME day VALUE v),
     dl AS (UNPIVOT d ON COLUMNS('^d[0-9]{8}$') INTO NAME day VALUE v),
     rl AS (UNPIVOT r ON COLUMNS('^d[0-9]{8}$') INTO NAME day VALUE v)
SELECT cl.province_state, cl.country_region, cl.lat, cl.lon,
       CAST(strptime(substr(cl.day, 2), '%Y%m%d') AS DATE) AS date,
       nullif(cl.v, -9223372036854775808) AS confirmed,
       nullif(dl.v, -9223372036854775808) AS deaths,
       nullif(rl.v, -9223372036854775808) AS recovered
FROM cl
LEFT JOIN dl ON cl.province_state IS NOT DISTINCT FROM dl.province_state
            AND cl.country_region = dl.country_region AND cl.lat IS NOT DISTINCT FROM dl.lat
            AND cl.lon IS NOT DISTINCT FROM dl.lon AND cl.day = dl.day
LEFT JOIN rl ON cl.province_state IS NOT DISTINCT FROM rl.province_state
            AND cl.country_region = rl.country_region AND cl.lat IS NOT DISTINCT FROM rl.lat
            AND cl.lon IS NOT DISTINCT FROM rl.lon AND cl.day = rl.day
