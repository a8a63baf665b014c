WITH seen AS (
  SELECT *, CASE WHEN recovered = 0 AND EXISTS (SELECT 1 FROM panel e WHERE e.province_state IS NOT DISTINCT FROM p.province_state
                 AND e.country_region = p.country_region AND e.lat IS NOT DISTINCT FROM p.lat AND e.lon IS NOT DISTINCT FROM p.lon
                 AND e.date < p.date AND e.recovered > 0) THEN NULL ELSE recovered END AS rec
  FROM panel p),
filled AS (
  SELECT province_state, country_region, lat, lon, date,
         CASE WHEN count(confirmed) OVER r > 0 THEN coalesce(last_value(confirmed IGNORE NULLS) OVER w, 0) END AS c,
         CASE WHEN count(deaths) OVER r > 0 THEN coalesce(last_value(deaths IGNORE NULLS) OVER w, 0) END AS d,
         CASE WHEN count(rec) OVER r > 0 THEN coalesce(last_value(rec IGNORE NULLS) OVER w, 0) END AS e
  FROM seen
  WINDOW r AS (PARTITION BY province_state, country_region, lat, lon),
         w AS (PARTITION BY province_state, country_region, lat, lon ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
lowered AS (
  SELECT province_state, country_region, lat, lon, date, min(c) OVER f AS confirmed, min(d) OVER f AS deaths, min(e) OVER f AS recovered
  FROM filled
  WINDOW f AS (PARTITION BY province_state, country_region, lat, lon ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT *, CASE WHEN confirmed IS NOT NULL THEN coalesce(confirmed - lag(confirmed) OVER w, 0) END AS new_confirmed,
       CASE WHEN deaths IS NOT NULL THEN coalesce(deaths - lag(deaths) OVER w, 0) END AS new_deaths,
       CASE WHEN recovered IS NOT NULL THEN coalesce(recovered - lag(recovered) OVER w, 0) END AS new_recovered
FROM lowered WINDOW w AS (PARTITION BY province_state, country_region, lat, lon ORDER BY date)
