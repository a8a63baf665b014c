WITH a AS (SELECT Artist AS artist, avg(popularity) AS mean_popularity, count(*) AS n_rows FROM songs GROUP BY Artist)
SELECT CAST(row_number() OVER (ORDER BY mean_popularity DESC NULLS LAST, artist) AS INTEGER) AS rank,
       artist, mean_popularity, n_rows
FROM a ORDER BY mean_popularity DESC NULLS LAST, artist LIMIT 10
