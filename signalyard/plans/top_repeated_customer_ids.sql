-- top_repeated_customer_ids: DuckDB statement of the query's result over the input tables.
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_id) AS BIGINT) AS rank, customer_id, n AS rows
FROM (SELECT customer_id, CAST(count(*) AS BIGINT) AS n FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
