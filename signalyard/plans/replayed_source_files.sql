-- replayed_source_files: DuckDB statement of the query's result over the input tables.
WITH l AS (SELECT source_file, loaded_at, count(*) AS n FROM raw_customers GROUP BY 1, 2)
SELECT source_file, CAST(count(*) AS BIGINT) AS loads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(arg_min(n, loaded_at) AS BIGINT) AS rows_first_load, CAST(arg_max(n, loaded_at) AS BIGINT) AS rows_last_load
FROM l GROUP BY source_file HAVING count(*) > 1
