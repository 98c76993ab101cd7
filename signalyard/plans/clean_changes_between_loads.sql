-- clean_changes_between_loads: DuckDB statement of the query's result over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
old AS (SELECT customer_id, email, created_at FROM (
    SELECT customer_id, lower(trim(email, (SELECT c FROM ws))) AS email, CASE WHEN regexp_matches(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS created_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY (CASE WHEN regexp_matches(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) DESC NULLS LAST, lower(trim(email, (SELECT c FROM ws))) ASC NULLS FIRST) AS rn
    FROM raw_customers WHERE created_at != 'created_at' AND loaded_at < (SELECT max(loaded_at) - INTERVAL 90 DAY FROM raw_customers)) WHERE rn = 1),
new AS (SELECT customer_id, email, created_at FROM (
    SELECT customer_id, lower(trim(email, (SELECT c FROM ws))) AS email, CASE WHEN regexp_matches(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS created_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY (CASE WHEN regexp_matches(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) DESC NULLS LAST, lower(trim(email, (SELECT c FROM ws))) ASC NULLS FIRST) AS rn
    FROM raw_customers WHERE created_at != 'created_at' ) WHERE rn = 1)
SELECT n.customer_id, CASE WHEN o.present IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       o.email AS old_email, n.email AS new_email, o.created_at AS old_created_at, n.created_at AS new_created_at
FROM new n LEFT JOIN (SELECT *, TRUE AS present FROM old) o ON n.customer_id IS NOT DISTINCT FROM o.customer_id
WHERE o.present IS NULL OR o.email IS DISTINCT FROM n.email OR o.created_at IS DISTINCT FROM n.created_at
