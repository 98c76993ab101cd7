-- quality_history_gaps: DuckDB statement of the query's result over the input tables.
WITH span AS (SELECT feed_name, min(run_date) AS lo, max(run_date) AS hi FROM quality_daily GROUP BY 1),
cal AS (SELECT feed_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
missing AS (SELECT c.feed_name, c.d FROM cal c WHERE NOT EXISTS (
  SELECT 1 FROM quality_daily q WHERE q.feed_name = c.feed_name AND q.run_date = c.d)),
runs AS (SELECT feed_name, d, d - CAST(row_number() OVER (PARTITION BY feed_name ORDER BY d) AS INTEGER) AS grp FROM missing)
SELECT feed_name, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS BIGINT) AS days FROM runs GROUP BY feed_name, grp
