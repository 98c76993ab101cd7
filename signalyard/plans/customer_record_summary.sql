-- customer_record_summary: DuckDB statement of the query's result over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
r AS (SELECT customer_id, CASE WHEN regexp_matches(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS t, nullif(lower(trim(email, (SELECT c FROM ws))), '') AS e FROM raw_customers
      WHERE created_at IS NULL OR created_at != 'created_at')
SELECT customer_id, CAST(count(*) AS BIGINT) AS records, CAST(count(t) AS BIGINT) AS valid_times,
       min(t) AS first_created_at, max(t) AS last_created_at, CAST(count(DISTINCT e) AS BIGINT) AS distinct_emails
FROM r GROUP BY customer_id
