SELECT duration_ms / 1000.0 AS var1, CAST(NULL AS DOUBLE) AS var2, CAST(NULL AS DOUBLE) AS var3 FROM songs
