WITH e AS (SELECT Genre AS genre, count(*) AS n_explicit FROM songs WHERE explicit GROUP BY Genre)
SELECT genre, n_explicit, n_explicit / (SELECT sum(n_explicit) FROM e) AS share,
       CAST(row_number() OVER (ORDER BY n_explicit DESC, genre) AS INTEGER) AS rank
FROM e
