SELECT Genre AS genre, count(*) AS n_rows, count(*) FILTER (WHERE explicit) AS n_explicit,
       count(*) FILTER (WHERE explicit) / count(*) AS rate
FROM songs GROUP BY Genre
