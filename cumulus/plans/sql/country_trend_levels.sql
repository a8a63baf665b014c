SELECT country_region, province_state, lat, lon, date, confirmed, deaths, recovered, population, code,
       100000.0 * confirmed / nullif(population, 0) AS incidence
FROM enriched WHERE isodow(date) = 1
