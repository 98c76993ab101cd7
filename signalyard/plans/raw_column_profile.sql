-- raw_column_profile: DuckDB statement of the query's result over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c)
SELECT 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id, (SELECT c FROM ws)) = '') AS BIGINT) AS blank_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count,
       CAST(min(length(customer_id)) AS BIGINT) AS min_length, CAST(max(length(customer_id)) AS BIGINT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'email' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE email IS NOT NULL AND trim(email, (SELECT c FROM ws)) = '') AS BIGINT) AS blank_count,
       CAST(count(DISTINCT email) AS BIGINT) AS distinct_count,
       CAST(min(length(email)) AS BIGINT) AS min_length, CAST(max(length(email)) AS BIGINT) AS max_length
FROM raw_customers
UNION ALL
SELECT 'created_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND trim(created_at, (SELECT c FROM ws)) = '') AS BIGINT) AS blank_count,
       CAST(count(DISTINCT created_at) AS BIGINT) AS distinct_count,
       CAST(min(length(created_at)) AS BIGINT) AS min_length, CAST(max(length(created_at)) AS BIGINT) AS max_length
FROM raw_customers
