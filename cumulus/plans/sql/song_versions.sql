WITH entry AS (SELECT id, popularity, trim(regexp_replace(lower(strip_accents(Title)), '\s+', ' ', 'g')) AS t,
                      trim(regexp_replace(lower(strip_accents(Artist)), '\s+', ' ', 'g')) AS a
               FROM songs QUALIFY row_number() OVER (PARTITION BY id ORDER BY Genre) = 1),
     cut AS (SELECT id, popularity, coalesce(nullif(trim(regexp_replace(t, '( - |\(|\[).*$', '', 's')), ''), t) AS t, split_part(a, ' feat. ', 1) AS a FROM entry)
SELECT id, first_value(id) OVER (PARTITION BY t, a ORDER BY popularity DESC, id) AS song_id, count(*) OVER (PARTITION BY t, a) AS versions
FROM cut
