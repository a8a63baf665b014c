WITH latest AS (SELECT * FROM enriched WHERE date = (SELECT max(date) FROM enriched)),
     peaks AS (SELECT country_region, max(recovered) AS peak FROM enriched GROUP BY 1),
     rec AS (SELECT CAST(coalesce(sum(coalesce(peak, 0)), 0) AS BIGINT) AS recovered_total FROM peaks),
     tot AS (SELECT CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS total_confirmed,
                    CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS total_deaths,
                    sum(coalesce(population, 0)) AS pop FROM latest),
     fatal AS (SELECT country_region AS most_fatal_country FROM latest
               ORDER BY deaths DESC NULLS LAST, country_region LIMIT 1)
SELECT total_confirmed, total_deaths,
       100.0 * total_deaths / nullif(total_confirmed, 0) AS fatality_pct,
       recovered_total, 100.0 * recovered_total / nullif(total_confirmed, 0) AS recovery_pct,
       100000.0 * total_confirmed / nullif(pop, 0) AS incidence, most_fatal_country
FROM tot, rec, fatal
