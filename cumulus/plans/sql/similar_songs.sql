-- Brute force: every song against every other.
WITH ok AS (SELECT id, Genre, danceability AS a, liveness AS b, energy AS c, loudness AS d, speechiness AS e, acousticness AS f,
                   instrumentalness AS g FROM songs),
     single AS (SELECT * FROM ok WHERE a + b + c + d + e + f + g IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY Genre) = 1),
     pairs AS (SELECT x.id, y.id AS similar_id,
                      round(sqrt((x.a - y.a) * (x.a - y.a) + (x.b - y.b) * (x.b - y.b) + (x.c - y.c) * (x.c - y.c)
                                 + (x.d - y.d) * (x.d - y.d) + (x.e - y.e) * (x.e - y.e) + (x.f - y.f) * (x.f - y.f)
                                 + (x.g - y.g) * (x.g - y.g)), 9) AS distance
               FROM single x JOIN single y ON x.id <> y.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance, similar_id) AS INTEGER) AS rank, similar_id, distance
FROM pairs QUALIFY rank <= 10
