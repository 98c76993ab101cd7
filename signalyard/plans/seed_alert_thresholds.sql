-- seed_alert_thresholds: DuckDB statement of the query's result over the input tables.
WITH defaults(metric_name, metric_type, threshold_abs, threshold_rate) AS (
  VALUES ('raw_row_count', 'row', 500, 0.2), ('clean_row_count', 'row', 500, 0.2),
         ('customer_id_empty_count', 'error_or_kpi', 10, 0.5), ('raw_duplicate_customer_id_rows', 'error_or_kpi', 10, 0.5),
         ('raw_created_at_invalid_count', 'error_or_kpi', 5, 0.5), ('clean_created_at_null_count', 'error_or_kpi', 5, 0.5),
         ('mart_daily_signups_sum_90d', 'error_or_kpi', 100, 0.3), ('mart_latest_cumulative', 'cumulative', 0, 0.0)
)
SELECT t.metric_name,
       CASE WHEN d.metric_name IS NOT NULL THEN d.metric_type ELSE t.metric_type END AS metric_type,
       CASE WHEN d.metric_name IS NOT NULL THEN CAST(d.threshold_abs AS BIGINT) ELSE t.threshold_abs END AS threshold_abs,
       CASE WHEN d.metric_name IS NOT NULL THEN CAST(d.threshold_rate AS DOUBLE) ELSE t.threshold_rate END AS threshold_rate,
       CASE WHEN d.metric_name IS NOT NULL THEN TRUE ELSE t.is_enabled END AS is_enabled,
       CASE WHEN d.metric_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE t.updated_at END AS updated_at
FROM alert_thresholds t LEFT JOIN defaults d ON t.metric_name = d.metric_name
UNION ALL
SELECT d.metric_name, d.metric_type, CAST(d.threshold_abs AS BIGINT), CAST(d.threshold_rate AS DOUBLE), TRUE, TIMESTAMPTZ '2025-01-01 00:00:00+00'
FROM defaults d WHERE d.metric_name NOT IN (SELECT metric_name FROM alert_thresholds)
