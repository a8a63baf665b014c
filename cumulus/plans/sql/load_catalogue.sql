WITH v AS (SELECT *, CASE WHEN release_date_precision = 'year' THEN release_date || '-01-01'
                          ELSE release_date END AS rd FROM songs)
SELECT Genre, Title, Artist, id, Album_cover_link, rd AS release_date,
       CASE WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(rd, '%Y-%m-%d') AS DATE) END AS release_day,
       release_date_precision, explicit, duration_ms / 1000.0 AS duration_s, popularity, key, mode,
       danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness
FROM v
