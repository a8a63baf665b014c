WITH a AS (SELECT Artist AS artist,
                  CASE WHEN count(danceability) = count(*) THEN quantile_cont(danceability, 0.5) END
                    AS median_danceability,
                  count(*) AS n_rows
           FROM songs GROUP BY Artist)
SELECT CAST(row_number() OVER (ORDER BY median_danceability DESC NULLS LAST, artist) AS INTEGER) AS rank,
       artist, median_danceability, n_rows
FROM a ORDER BY median_danceability DESC NULLS LAST, artist LIMIT 10
