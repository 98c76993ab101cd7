-- alert_counts_by_month: DuckDB statement of the query's result over the input tables.
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month, metric_name, rule_version,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE is_spike) AS BIGINT) AS spikes,
       CAST(count(*) FILTER (WHERE is_drop) AS BIGINT) AS drops, CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies,
       CAST(count(*) FILTER (WHERE is_anomaly IS NULL) AS BIGINT) AS unknown,
       CAST(count(DISTINCT feed_name) FILTER (WHERE is_anomaly) AS BIGINT) AS feeds
FROM quality_alerts GROUP BY 1, 2, 3
