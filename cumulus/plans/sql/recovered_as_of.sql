WITH bp AS (SELECT country_region, province_state, date, max(recovered) AS m FROM panel GROUP BY 1, 2, 3),
     rp AS (SELECT country_region, province_state, date,
                   coalesce(max(m) OVER (PARTITION BY country_region, province_state ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
            FROM bp),
     bc AS (SELECT country_region, date, max(recovered) AS m FROM panel GROUP BY 1, 2),
     rc AS (SELECT country_region, date,
                   coalesce(max(m) OVER (PARTITION BY country_region ORDER BY date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
            FROM bc)
SELECT p.province_state, p.country_region, p.lat, p.lon, p.date, p.recovered,
       CAST(rp.before AS BIGINT) AS recovered_before, CAST(rc.before AS BIGINT) AS country_recovered_before
FROM panel p
JOIN rp ON rp.country_region = p.country_region AND rp.province_state IS NOT DISTINCT FROM p.province_state
       AND rp.date = p.date
JOIN rc ON rc.country_region = p.country_region AND rc.date = p.date
