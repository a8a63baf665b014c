SELECT Genre AS genre,
       array_to_string(list_transform(string_split(Genre, ' '),
                       lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS label,
       count(*) AS n_rows
FROM songs GROUP BY Genre
