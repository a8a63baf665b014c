WITH h AS (
  SELECT 'confirmed_wide' AS source, min(d) AS first_date, max(d) AS last_date FROM (
    SELECT CAST(strptime(substr(column_name, 2), '%Y%m%d') AS DATE) AS d
    FROM (DESCRIBE confirmed_wide) WHERE regexp_matches(column_name, '^d[0-9]{8}$'))
  UNION ALL
  SELECT 'deaths_wide', min(d), max(d) FROM (
    SELECT CAST(strptime(substr(column_name, 2), '%Y%m%d') AS DATE) AS d
    FROM (DESCRIBE deaths_wide) WHERE regexp_matches(column_name, '^d[0-9]{8}$'))
  UNION ALL
  SELECT 'recovered_wide', min(d), max(d) FROM (
    SELECT CAST(strptime(substr(column_name, 2), '%Y%m%d') AS DATE) AS d
    FROM (DESCRIBE recovered_wide) WHERE regexp_matches(column_name, '^d[0-9]{8}$')))
SELECT source, first_date, last_date, (SELECT count(DISTINCT last_date) = 1 FROM h) AS aligned FROM h
