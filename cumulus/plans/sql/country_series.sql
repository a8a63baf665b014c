SELECT country_region, date, code, CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths,
       CAST(sum(coalesce(population, 0)) AS BIGINT) AS population
FROM enriched GROUP BY country_region, date, code
