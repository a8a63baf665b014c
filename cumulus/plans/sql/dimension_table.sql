-- The country dimension: feed name -> lookup alias -> alpha-2 code -> continent, with the
-- caller's continent and code fixes, and the 2020 population of the aliased population row.
WITH names AS (SELECT DISTINCT country_region AS name FROM confirmed_wide),
     fixes AS (SELECT DISTINCT fix_set, match_value, new_value FROM name_fixes),
     base AS (SELECT n.name, coalesce(f.new_value, n.name) AS lookup_name
              FROM names n LEFT JOIN fixes f ON f.fix_set = 'lookup_alias' AND f.match_value = n.name),
     coded AS (SELECT b.name, cc.alpha2,
                      CASE cc.continent_code WHEN 'AF' THEN 'Africa' WHEN 'AN' THEN 'Antarctica'
                           WHEN 'AS' THEN 'Asia' WHEN 'EU' THEN 'Europe' WHEN 'NA' THEN 'North America'
                           WHEN 'OC' THEN 'Oceania' WHEN 'SA' THEN 'South America' END AS cont
               FROM base b LEFT JOIN country_codes cc ON cc.name = b.lookup_name),
     fixed AS (SELECT c.name,
                      coalesce(kf.new_value, CASE WHEN c.cont IS NULL THEN 'UNKNOWN' ELSE c.alpha2 END) AS code,
                      coalesce(cf.new_value, coalesce(c.cont, 'Unknown')) AS continent
               FROM coded c
               LEFT JOIN fixes cf ON cf.fix_set = 'continent_fix' AND cf.match_value = c.name
               LEFT JOIN fixes kf ON kf.fix_set = 'code_fix' AND kf.match_value = c.name),
     pop AS (SELECT coalesce(pa.new_value, p.country_name) AS name, max(p.y2020) AS pop
             FROM population_wide p
             LEFT JOIN fixes pa ON pa.fix_set = 'population_alias' AND pa.match_value = p.country_name
             GROUP BY 1)
SELECT f.code, f.name, f.continent, CAST(coalesce(pop.pop, 0) AS BIGINT) AS population
FROM fixed f LEFT JOIN pop ON pop.name = f.name
