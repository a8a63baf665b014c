SELECT date, CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed,
       CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths
FROM panel WHERE isodow(date) = 1 GROUP BY date
