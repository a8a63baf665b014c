WITH s AS (SELECT country_region, date, code, CAST(sum(coalesce(confirmed, 0)) AS BIGINT) AS confirmed
           FROM enriched GROUP BY country_region, date, code),
     l AS (SELECT * FROM s WHERE date = (SELECT max(date) FROM s))
SELECT CAST(row_number() OVER (ORDER BY confirmed DESC, country_region, code NULLS LAST) AS INTEGER) AS rank,
       country_region, code, confirmed
FROM l ORDER BY confirmed DESC, country_region, code NULLS LAST LIMIT 10
