WITH lv AS (SELECT date, sum(coalesce(confirmed, 0)) AS confirmed, sum(coalesce(deaths, 0)) AS deaths
            FROM panel WHERE isodow(date) = 1 GROUP BY date),
     d AS (SELECT date, coalesce(confirmed - lag(confirmed) OVER (ORDER BY date), 0) AS cd,
                  coalesce(deaths - lag(deaths) OVER (ORDER BY date), 0) AS dd FROM lv),
     t AS (SELECT * FROM d WHERE date < (SELECT max(date) FROM d))
SELECT date, CAST(cd AS BIGINT) AS confirmed_diff,
       coalesce(100.0 * (cd / nullif(CAST(lag(cd) OVER (ORDER BY date) AS DOUBLE), 0) - 1), 0) AS confirmed_pct,
       CAST(dd AS BIGINT) AS deaths_diff,
       coalesce(100.0 * (dd / nullif(CAST(lag(dd) OVER (ORDER BY date) AS DOUBLE), 0) - 1), 0) AS deaths_pct
FROM t
