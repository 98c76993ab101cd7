-- whitespace_variant_ids: DuckDB statement of the query's result over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c)
SELECT trim(customer_id, (SELECT c FROM ws)) AS trimmed_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows
FROM raw_customers WHERE NOT (customer_id IS NULL OR trim(customer_id, (SELECT c FROM ws)) = '') GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
