WITH s AS (SELECT country_region, date, code, sum(coalesce(confirmed, 0)) AS confirmed,
                  sum(coalesce(deaths, 0)) AS deaths, sum(coalesce(population, 0)) AS population
           FROM enriched GROUP BY country_region, date, code),
     l AS (SELECT * FROM s WHERE date = (SELECT max(date) FROM s)),
     top AS (SELECT DISTINCT country_region FROM
               (SELECT country_region FROM l ORDER BY confirmed DESC, country_region, code NULLS LAST LIMIT 10)),
     peaks AS (SELECT country_region, max(recovered) AS recovered FROM enriched GROUP BY 1),
     r AS (SELECT l.country_region, l.code, CAST(l.confirmed AS BIGINT) AS confirmed, CAST(l.deaths AS BIGINT) AS deaths,
                  CAST(l.population AS BIGINT) AS population, CAST(coalesce(p.recovered, 0) AS BIGINT) AS recovered,
                  CAST(l.confirmed AS DOUBLE) / nullif(l.population, 0) AS i,
                  CAST(l.deaths AS DOUBLE) / nullif(l.confirmed, 0) AS f,
                  CAST(coalesce(p.recovered, 0) AS DOUBLE) / nullif(l.confirmed, 0) AS rr
           FROM l JOIN top USING (country_region) LEFT JOIN peaks p USING (country_region))
SELECT country_region, code, confirmed, deaths, population, recovered,
       100 * i AS infection_pct, 100 * f AS fatality_pct, 100 * rr AS recovery_pct,
       100 * i / nullif(100 * i + 100 * f + 10 * rr, 0) AS infection_share,
       100 * f / nullif(100 * i + 100 * f + 10 * rr, 0) AS fatality_share,
       10 * rr / nullif(100 * i + 100 * f + 10 * rr, 0) AS recovery_share
FROM r
