-- exact_duplicate_raw_rows: DuckDB statement of the query's result over the input tables.
SELECT customer_id, email, created_at, source_file, line_no, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_customers GROUP BY ALL HAVING count(*) > 1
