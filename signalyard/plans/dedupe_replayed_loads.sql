-- dedupe_replayed_loads: DuckDB statement of the query's result over the input tables.
SELECT source_file, line_no, loaded_at, customer_id, email, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY loaded_at) AS rn FROM raw_customers) WHERE rn = 1
