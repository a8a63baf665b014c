WITH fx AS (SELECT DISTINCT fix_set, match_value, new_value FROM name_fixes),
     pan AS (SELECT p.province_state, coalesce(f.new_value, p.country_region) AS country_region, p.lat, p.lon,
                    p.date, p.confirmed, p.deaths, p.recovered
             FROM panel p LEFT JOIN fx f ON f.fix_set = 'promote_territory' AND f.match_value = p.province_state),
     atday AS (SELECT * FROM pan WHERE date = (SELECT max(date) FROM pan)),
     bef AS (SELECT country_region, province_state, max(recovered) AS m FROM pan
             WHERE date < (SELECT max(date) FROM pan) GROUP BY 1, 2),
     r AS (SELECT a.confirmed, a.deaths, CAST(coalesce(b.m, 0) AS BIGINT) AS recovered
           FROM atday a LEFT JOIN bef b ON b.country_region = a.country_region
                                    AND b.province_state IS NOT DISTINCT FROM a.province_state
           WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL),
     mx AS (SELECT 'confirmed' AS measure, CAST(coalesce(max(confirmed), 0) AS BIGINT) AS max_value FROM r
            UNION ALL SELECT 'deaths', CAST(coalesce(max(deaths), 0) AS BIGINT) FROM r
            UNION ALL SELECT 'recovered', CAST(coalesce(max(recovered), 0) AS BIGINT) FROM r),
     ed AS (SELECT measure, max_value,
                   [CAST(0 AS BIGINT)] || list_filter(list_transform(range(1, 19), lambda k: CAST(pow(10, k) AS BIGINT)),
                                                      lambda p: p < max_value) AS raw FROM mx),
     fin AS (SELECT measure, max_value,
                    CASE WHEN len(raw) < 4 THEN [CAST(0 AS BIGINT), 10, 100, 1000]
                         ELSE raw[1:len(raw) - 1] || [max_value] END AS edges FROM ed)
SELECT measure, max_value, edges, list_transform(edges, lambda e: ln(e + 1)) AS log_edges FROM fin
