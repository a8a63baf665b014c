WITH lv AS (SELECT continent, date, CAST(sum(coalesce(confirmed, 0)) AS DOUBLE) AS level
            FROM enriched WHERE continent IS NOT NULL AND continent <> 'Unknown' AND isodow(date) = 1
            GROUP BY continent, date),
     p AS (SELECT continent, max(level) AS peak FROM lv GROUP BY continent)
SELECT continent, peak, CAST(row_number() OVER (ORDER BY peak DESC NULLS LAST, continent) AS INTEGER) AS rank
FROM p
