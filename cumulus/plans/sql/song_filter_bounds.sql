WITH v AS (SELECT *, CASE WHEN release_date_precision = 'year' THEN release_date || '-01-01'
                          ELSE release_date END AS rd FROM songs),
     w AS (SELECT *, CASE WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN CAST(try_strptime(rd, '%Y-%m-%d') AS DATE) END AS day FROM v)
SELECT min(day) AS min_release, max(day) AS max_release,
       CAST(floor(min(duration_ms / 1000.0)) AS BIGINT) AS min_duration_s,
       CAST(ceil(max(duration_ms / 1000.0)) AS BIGINT) AS max_duration_s,
       count(DISTINCT Genre) AS n_genres
FROM w
