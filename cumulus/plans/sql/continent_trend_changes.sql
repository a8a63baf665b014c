WITH lv AS (SELECT continent, date, CAST(sum(coalesce(confirmed, 0)) AS DOUBLE) AS level
            FROM enriched WHERE continent IS NOT NULL AND continent <> 'Unknown' AND isodow(date) = 1
            GROUP BY continent, date),
     d AS (SELECT continent, date, level,
                  coalesce(level - lag(level) OVER (PARTITION BY continent ORDER BY date), 0) AS difference
           FROM lv),
     t AS (SELECT * FROM d WHERE date > (SELECT min(date) FROM d))
SELECT continent, date, level, difference,
       coalesce(100.0 * (level / nullif(lag(level) OVER (PARTITION BY continent ORDER BY date), 0) - 1), 0)
         AS perc_change
FROM t
