SELECT min(date) AS first_date, max(date) AS latest_date, count(DISTINCT date) AS n_dates,
       count(DISTINCT country_region) AS n_countries,
       strftime(max(date), '%Y-%m-%d') AS latest_iso, strftime(max(date), '%m/%d/%Y') AS latest_us
FROM panel
