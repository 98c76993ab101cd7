-- validate_raw_rows: DuckDB statement of the query's result over the input tables.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
t AS (
  SELECT *, list_filter([
      CASE WHEN customer_id = 'customer_id' AND email = 'email' AND created_at = 'created_at' THEN 'header' END,
      CASE WHEN (customer_id IS NULL OR trim(customer_id, (SELECT c FROM ws)) = '') THEN 'id_blank' END,
      CASE WHEN (CASE WHEN regexp_matches(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(regexp_replace(trim(created_at, (SELECT c FROM ws)), '[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') || ' +0000', '%Y-%m-%d %H:%M:%S %z') END) IS NULL THEN 'time_invalid' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_customers)
SELECT customer_id, email, created_at, source_file, line_no, loaded_at, reasons FROM t WHERE len(reasons) > 0
