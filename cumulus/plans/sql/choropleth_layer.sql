WITH fx AS (SELECT DISTINCT fix_set, match_value, new_value FROM name_fixes),
     pan AS (SELECT p.province_state, coalesce(f.new_value, p.country_region) AS country_region, p.lat, p.lon,
                    p.date, p.confirmed, p.deaths, p.recovered
             FROM panel p LEFT JOIN fx f ON f.fix_set = 'promote_territory' AND f.match_value = p.province_state),
     day AS (SELECT max(date) AS d FROM pan),
     atday AS (SELECT * FROM pan WHERE date = (SELECT d FROM day)),
     bef AS (SELECT country_region, province_state, max(recovered) AS m FROM pan
             WHERE date < (SELECT d FROM day) GROUP BY 1, 2),
     r AS (SELECT a.confirmed, a.deaths, CAST(coalesce(b.m, 0) AS BIGINT) AS recovered
           FROM atday a LEFT JOIN bef b ON b.country_region = a.country_region
                                    AND b.province_state IS NOT DISTINCT FROM a.province_state
           WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL),
     mx AS (SELECT CAST(coalesce(max(confirmed), 0) AS BIGINT) AS mc, CAST(coalesce(max(deaths), 0) AS BIGINT) AS md,
                   CAST(coalesce(max(recovered), 0) AS BIGINT) AS mr FROM r),
     ed AS (SELECT [CAST(0 AS BIGINT)] || list_filter(list_transform(range(1, 19), lambda k: CAST(pow(10, k) AS BIGINT)), lambda p: p < mc) AS ec,
                   [CAST(0 AS BIGINT)] || list_filter(list_transform(range(1, 19), lambda k: CAST(pow(10, k) AS BIGINT)), lambda p: p < md) AS edd,
                   [CAST(0 AS BIGINT)] || list_filter(list_transform(range(1, 19), lambda k: CAST(pow(10, k) AS BIGINT)), lambda p: p < mr) AS er,
                   mc, md, mr FROM mx),
     edges AS (SELECT CASE WHEN len(ec) < 4 THEN [CAST(0 AS BIGINT), 10, 100, 1000] ELSE ec[1:len(ec) - 1] || [mc] END AS ec,
                      CASE WHEN len(edd) < 4 THEN [CAST(0 AS BIGINT), 10, 100, 1000] ELSE edd[1:len(edd) - 1] || [md] END AS edd,
                      CASE WHEN len(er) < 4 THEN [CAST(0 AS BIGINT), 10, 100, 1000] ELSE er[1:len(er) - 1] || [mr] END AS er
               FROM ed),
     country AS (SELECT country_region, max(confirmed) FILTER (date = (SELECT d FROM day)) AS confirmed,
                        max(deaths) FILTER (date = (SELECT d FROM day)) AS deaths,
                        max(recovered) FILTER (date < (SELECT d FROM day)) AS recovered FROM pan GROUP BY 1),
     meas AS (SELECT coalesce(f.new_value, c.country_region) AS country_region, c.confirmed, c.deaths, c.recovered
              FROM country c LEFT JOIN fx f ON f.fix_set = 'map_alias' AND f.match_value = c.country_region
              QUALIFY row_number() OVER (PARTITION BY coalesce(f.new_value, c.country_region)
                                         ORDER BY c.country_region) = 1),
     v AS (SELECT b.properties.ADMIN AS admin, b.properties.ISO_A3 AS iso_a3, b.geometry,
                  CAST(coalesce(m.confirmed, 0) AS BIGINT) AS confirmed, CAST(coalesce(m.deaths, 0) AS BIGINT) AS deaths,
                  CAST(coalesce(m.recovered, 0) AS BIGINT) AS recovered
           FROM borders b LEFT JOIN meas m ON m.country_region = b.properties.ADMIN)
SELECT admin, iso_a3, confirmed, deaths, recovered,
       CAST(len(list_filter(ec[2:len(ec) - 1], lambda e: e <= confirmed)) AS INTEGER) AS confirmed_bin,
       CAST(len(list_filter(edd[2:len(edd) - 1], lambda e: e <= deaths)) AS INTEGER) AS deaths_bin,
       CAST(len(list_filter(er[2:len(er) - 1], lambda e: e <= recovered)) AS INTEGER) AS recovered_bin,
       geometry
FROM v, edges
