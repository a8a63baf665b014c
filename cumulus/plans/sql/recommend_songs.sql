-- Brute force: every probe against every complete catalogue row.
WITH ranges AS (
       SELECT min(danceability) AS dl, max(danceability) AS dh, min(liveness) AS ll, max(liveness) AS lh,
              min(energy) AS el, max(energy) AS eh, min(loudness) AS ol, max(loudness) AS oh,
              min(speechiness) AS sl, max(speechiness) AS sh, min(acousticness) AS al, max(acousticness) AS ah,
              min(instrumentalness) AS il, max(instrumentalness) AS ih FROM songs),
     q AS (SELECT request_id,
                  list_filter(string_split(coalesce(regexp_extract(url, '^[^?]*\?([^#]*)', 1), ''), '&'),
                              lambda p: p <> '') AS pairs
           FROM song_requests),
     v AS (SELECT request_id, name, pairs FROM q,
                  (VALUES ('danceability'), ('liveness'), ('energy'), ('loudness'), ('speechiness'),
                          ('acousticness'), ('instrumentalness')) AS f(name)),
     first AS (SELECT request_id, name,
                      list_filter(pairs, lambda p: split_part(p, '=', 1) = name)[1] AS pair FROM v),
     raw AS (SELECT request_id, name,
                    CASE WHEN strpos(pair, '=') > 0 THEN trim(url_decode(replace(substr(pair, strpos(pair, '=') + 1), '+', ' '))) END AS txt
             FROM first),
     num AS (SELECT request_id, name,
                    CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(txt AS DOUBLE) END AS x FROM raw),
     p AS (SELECT request_id,
                  max(x) FILTER (WHERE name = 'danceability') AS danceability,
                  max(x) FILTER (WHERE name = 'liveness') AS liveness,
                  max(x) FILTER (WHERE name = 'energy') AS energy,
                  max(x) FILTER (WHERE name = 'loudness') AS loudness,
                  max(x) FILTER (WHERE name = 'speechiness') AS speechiness,
                  max(x) FILTER (WHERE name = 'acousticness') AS acousticness,
                  max(x) FILTER (WHERE name = 'instrumentalness') AS instrumentalness
           FROM num GROUP BY request_id),
     probe AS (SELECT p.request_id,
       CASE WHEN p.danceability IS NULL THEN (dh - dl) / 2 + dl ELSE least(greatest(p.danceability, dl), dh) END AS danceability,
       CASE WHEN p.liveness IS NULL THEN (lh - ll) / 2 + ll ELSE least(greatest(p.liveness, ll), lh) END AS liveness,
       CASE WHEN p.energy IS NULL THEN (eh - el) / 2 + el ELSE least(greatest(p.energy, el), eh) END AS energy,
       CASE WHEN p.loudness IS NULL THEN (oh - ol) / 2 + ol ELSE least(greatest(p.loudness, ol), oh) END AS loudness,
       CASE WHEN p.speechiness IS NULL THEN (sh - sl) / 2 + sl ELSE least(greatest(p.speechiness, sl), sh) END AS speechiness,
       CASE WHEN p.acousticness IS NULL THEN (ah - al) / 2 + al ELSE least(greatest(p.acousticness, al), ah) END AS acousticness,
       CASE WHEN p.instrumentalness IS NULL THEN (ih - il) / 2 + il ELSE least(greatest(p.instrumentalness, il), ih) END AS instrumentalness
FROM p, ranges),
     ok AS (SELECT * FROM songs WHERE danceability IS NOT NULL AND liveness IS NOT NULL AND energy IS NOT NULL
                                  AND loudness IS NOT NULL AND speechiness IS NOT NULL
                                  AND acousticness IS NOT NULL AND instrumentalness IS NOT NULL),
     d AS (SELECT p.request_id, s.id, s.Genre, s.Title, s.Artist, s.Album_cover_link, s.duration_ms,
                  sqrt((p.danceability - s.danceability) * (p.danceability - s.danceability)
                       + (p.liveness - s.liveness) * (p.liveness - s.liveness)
                       + (p.energy - s.energy) * (p.energy - s.energy)
                       + (p.loudness - s.loudness) * (p.loudness - s.loudness)
                       + (p.speechiness - s.speechiness) * (p.speechiness - s.speechiness)
                       + (p.acousticness - s.acousticness) * (p.acousticness - s.acousticness)
                       + (p.instrumentalness - s.instrumentalness) * (p.instrumentalness - s.instrumentalness))
                    AS distance
           FROM probe p CROSS JOIN ok s),
     best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id, Genre) AS rn
                             FROM d) WHERE rn = 1)
SELECT request_id, id, Title AS title, Artist AS artist,
       array_to_string(list_transform(string_split(Genre, ' '),
                       lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS genre_label,
       CAST(floor(duration_ms / 1000 / 60) AS BIGINT) AS minutes, Album_cover_link AS cover,
       'https://tracks.example.test/track/' || id AS link, distance
FROM best
