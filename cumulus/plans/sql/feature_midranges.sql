WITH m AS (
  SELECT 'danceability' AS feature, min(danceability) AS lo, max(danceability) AS hi FROM songs
  UNION ALL SELECT 'liveness', min(liveness), max(liveness) FROM songs
  UNION ALL SELECT 'energy', min(energy), max(energy) FROM songs
  UNION ALL SELECT 'loudness', min(loudness), max(loudness) FROM songs
  UNION ALL SELECT 'speechiness', min(speechiness), max(speechiness) FROM songs
  UNION ALL SELECT 'acousticness', min(acousticness), max(acousticness) FROM songs
  UNION ALL SELECT 'instrumentalness', min(instrumentalness), max(instrumentalness) FROM songs)
SELECT feature, CAST(lo AS DOUBLE) AS min_value, CAST(hi AS DOUBLE) AS max_value,
       (hi - lo) / 2 + lo AS mid_value
FROM m
