WITH lv AS (SELECT * FROM enriched WHERE isodow(date) = 1),
     a AS (SELECT country_region, max(population) AS population, max(confirmed) AS max_confirmed,
                  max(deaths) AS max_deaths, max(recovered) AS recovered FROM lv GROUP BY 1)
SELECT country_region, population, max_confirmed, max_deaths, recovered,
       100.0 * max_deaths / nullif(max_confirmed, 0) AS fatality_pct,
       100000.0 * max_confirmed / nullif(population, 0) AS incidence
FROM a
