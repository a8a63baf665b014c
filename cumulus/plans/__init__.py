"""End-to-end jobs. Every function named after a job takes ``(spark, data_dir, ...)``,
reads its input tables from ``data_dir`` and returns the job's result as a DataFrame."""
