SELECT continent, date, CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths,
       CAST(sum(coalesce(recovered, 0)) AS BIGINT) AS recovered,
       CAST(sum(coalesce(population, 0)) AS BIGINT) AS population,
       100000.0 * sum(coalesce(confirmed, 0)) / nullif(sum(coalesce(population, 0)), 0) AS incidence
FROM enriched
WHERE continent IS NOT NULL AND continent <> 'Unknown' AND isodow(date) = 1
GROUP BY continent, date
