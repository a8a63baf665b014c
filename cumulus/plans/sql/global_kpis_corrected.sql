WITH latest AS (SELECT * FROM enriched WHERE date = (SELECT max(date) FROM enriched)),
     per_day AS (SELECT country_region, date, sum(coalesce(recovered, 0)) AS rec FROM enriched GROUP BY 1, 2),
     peaks AS (SELECT country_region, max(rec) AS peak FROM per_day GROUP BY 1),
     rec AS (SELECT CAST(coalesce(sum(peak), 0) AS BIGINT) AS recovered_total FROM peaks),
     by_country AS (SELECT country_region, sum(coalesce(confirmed, 0)) AS confirmed,
                           sum(coalesce(deaths, 0)) AS deaths, coalesce(max(population), 0) AS population
                    FROM latest GROUP BY 1),
     tot AS (SELECT CAST(sum(confirmed) AS BIGINT) AS total_confirmed, CAST(sum(deaths) AS BIGINT) AS total_deaths,
                    sum(population) AS pop FROM by_country),
     fatal AS (SELECT country_region AS most_fatal_country FROM by_country
               ORDER BY deaths DESC, country_region LIMIT 1)
SELECT total_confirmed, total_deaths,
       100.0 * total_deaths / nullif(total_confirmed, 0) AS fatality_pct,
       recovered_total, 100.0 * recovered_total / nullif(total_confirmed, 0) AS recovery_pct,
       100000.0 * total_confirmed / nullif(pop, 0) AS incidence, most_fatal_country
FROM tot, rec, fatal
