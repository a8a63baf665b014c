WITH v AS (SELECT *, CASE WHEN release_date_precision = 'year' THEN release_date || '-01-01'
                          ELSE release_date END AS rd, duration_ms / 1000.0 AS duration_s FROM songs),
     w AS (SELECT *, CASE WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN CAST(try_strptime(rd, '%Y-%m-%d') AS DATE) END AS day FROM v),
     b AS (SELECT min(day) AS d0, max(day) AS d1, floor(min(duration_s)) AS s0, ceil(max(duration_s)) AS s1 FROM w)
SELECT Genre, Title, Artist, rd AS release_date, explicit, duration_s, popularity, danceability, energy,
       loudness, speechiness, acousticness, instrumentalness, liveness
FROM w, b WHERE day > d0 AND day < d1 AND duration_s > s0 AND duration_s < s1
