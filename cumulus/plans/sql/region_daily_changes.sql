SELECT province_state, country_region, lat, lon, date,
       CAST(coalesce(confirmed - lag(confirmed) OVER w, 0) AS BIGINT) AS new_confirmed,
       CAST(coalesce(deaths - lag(deaths) OVER w, 0) AS BIGINT) AS new_deaths,
       CAST(coalesce(recovered - lag(recovered) OVER w, 0) AS BIGINT) AS new_recovered,
       coalesce(100.0 * (confirmed / nullif(CAST(lag(confirmed) OVER w AS DOUBLE), 0) - 1), 0) AS pct_confirmed,
       coalesce(100.0 * (deaths / nullif(CAST(lag(deaths) OVER w AS DOUBLE), 0) - 1), 0) AS pct_deaths,
       coalesce(100.0 * (recovered / nullif(CAST(lag(recovered) OVER w AS DOUBLE), 0) - 1), 0) AS pct_recovered
FROM panel WINDOW w AS (PARTITION BY province_state, country_region, lat, lon ORDER BY date)
