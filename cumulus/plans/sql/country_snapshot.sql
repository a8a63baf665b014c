SELECT country_region, CAST(coalesce(max(confirmed), 0) AS BIGINT) AS confirmed,
       CAST(coalesce(max(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(max(recovered), 0) AS BIGINT) AS recovered
FROM panel WHERE date = (SELECT max(date) FROM panel)
GROUP BY country_region
