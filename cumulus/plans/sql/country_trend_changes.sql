WITH lv AS (SELECT country_region, province_state, lat, lon, date, confirmed, deaths,
                   100000.0 * confirmed / nullif(population, 0) AS incidence
            FROM enriched WHERE isodow(date) = 1),
     d AS (SELECT *,
             coalesce(confirmed - lag(confirmed) OVER w, 0) AS confirmed_diff,
             coalesce(deaths - lag(deaths) OVER w, 0) AS deaths_diff,
             coalesce(incidence - lag(incidence) OVER w, 0) AS incidence_diff
           FROM lv WINDOW w AS (PARTITION BY country_region, province_state, lat, lon ORDER BY date)),
     p AS (SELECT *,
             coalesce(100.0 * (confirmed_diff / nullif(CAST(lag(confirmed_diff) OVER w AS DOUBLE), 0) - 1), 0) AS confirmed_pct,
             coalesce(100.0 * (deaths_diff / nullif(CAST(lag(deaths_diff) OVER w AS DOUBLE), 0) - 1), 0) AS deaths_pct,
             coalesce(100.0 * (incidence_diff / nullif(lag(incidence_diff) OVER w, 0) - 1), 0) AS incidence_pct,
             min(date) OVER (PARTITION BY country_region) AS first_d,
             max(date) OVER (PARTITION BY country_region) AS last_d
           FROM d WINDOW w AS (PARTITION BY country_region, province_state, lat, lon ORDER BY date))
SELECT country_region, province_state, lat, lon, date,
       CAST(confirmed_diff AS BIGINT) AS confirmed_diff, confirmed_pct,
       CAST(deaths_diff AS BIGINT) AS deaths_diff, deaths_pct,
       CAST(incidence_diff AS DOUBLE) AS incidence_diff, incidence_pct
FROM p WHERE date <> first_d AND date <> last_d
