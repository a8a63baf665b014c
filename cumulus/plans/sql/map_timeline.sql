WITH fx AS (SELECT DISTINCT fix_set, match_value, new_value FROM name_fixes),
     tot AS (SELECT coalesce(f.new_value, p.country_region) AS country_region, p.date, coalesce(sum(p.confirmed), 0) AS confirmed,
                    coalesce(sum(p.deaths), 0) AS deaths, coalesce(sum(p.recovered), 0) AS recovered
             FROM panel p LEFT JOIN fx f ON f.fix_set = 'promote_territory' AND f.match_value = p.province_state GROUP BY 1, 2),
     rep AS (SELECT country_region, date, confirmed, deaths,
                    coalesce(max(recovered) OVER (PARTITION BY country_region ORDER BY date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS recovered FROM tot),
     named AS (SELECT coalesce(f.new_value, r.country_region) AS admin, r.*
               FROM rep r LEFT JOIN fx f ON f.fix_set = 'map_alias' AND f.match_value = r.country_region
               QUALIFY row_number() OVER (PARTITION BY coalesce(f.new_value, r.country_region), r.date ORDER BY r.country_region) = 1),
     v AS (SELECT b.admin, d.date, CAST(coalesce(n.confirmed, 0) AS BIGINT) AS confirmed,
                  CAST(coalesce(n.deaths, 0) AS BIGINT) AS deaths, CAST(coalesce(n.recovered, 0) AS BIGINT) AS recovered
           FROM (SELECT DISTINCT properties.ADMIN AS admin FROM borders WHERE properties.ADMIN IS NOT NULL) b
           CROSS JOIN (SELECT DISTINCT date FROM panel) d LEFT JOIN named n ON n.admin = b.admin AND n.date = d.date),
     e AS (SELECT unnest(range(1, 19)) AS k),
     steps AS (SELECT 5 * CAST(pow(10, k) AS HUGEINT) AS edge FROM e),
     top AS (SELECT max(confirmed) AS c, max(deaths) AS d, max(recovered) AS r FROM v),
     inner_edges AS (SELECT (SELECT list(edge ORDER BY edge) FROM steps WHERE edge < c) AS ec,
                            (SELECT list(edge ORDER BY edge) FROM steps WHERE edge < d) AS ed,
                            (SELECT list(edge ORDER BY edge) FROM steps WHERE edge < r) AS er FROM top)
SELECT admin, date, confirmed, deaths, recovered,
       CAST(coalesce(len(list_filter(ec[1:len(ec) - 1], lambda x: x <= confirmed)), 0) AS INTEGER) AS confirmed_class,
       CAST(coalesce(len(list_filter(ed[1:len(ed) - 1], lambda x: x <= deaths)), 0) AS INTEGER) AS deaths_class,
       CAST(coalesce(len(list_filter(er[1:len(er) - 1], lambda x: x <= recovered)), 0) AS INTEGER) AS recovered_class
FROM v, inner_edges
