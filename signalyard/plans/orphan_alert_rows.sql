-- orphan_alert_rows: DuckDB statement of the query's result over the input tables.
SELECT feed_name, run_date, metric_name, rule_version, created_at FROM quality_alerts a
WHERE NOT EXISTS (SELECT 1 FROM quality_daily q WHERE q.feed_name = a.feed_name AND q.run_date = a.run_date)
