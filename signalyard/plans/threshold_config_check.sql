-- threshold_config_check: DuckDB statement of the query's result over the input tables.
WITH t AS (SELECT *, count(*) OVER (PARTITION BY metric_name) AS copies FROM alert_thresholds),
i AS (
  SELECT metric_name, 'duplicate_name' AS issue FROM t WHERE copies >= 2
  UNION ALL SELECT metric_name, 'unknown_metric' FROM t WHERE metric_name NOT IN ('raw_row_count', 'clean_row_count', 'customer_id_empty_count', 'raw_duplicate_customer_id_rows', 'raw_created_at_invalid_count', 'clean_created_at_null_count', 'mart_daily_signups_sum_90d', 'mart_latest_cumulative')
  UNION ALL SELECT metric_name, 'bad_type' FROM t WHERE metric_type IS NULL OR metric_type NOT IN ('row', 'error_or_kpi', 'cumulative')
  UNION ALL SELECT metric_name, 'enabled_null' FROM t WHERE is_enabled IS NULL
  UNION ALL SELECT metric_name, 'abs_null' FROM t WHERE threshold_abs IS NULL
  UNION ALL SELECT metric_name, 'rate_null' FROM t WHERE threshold_rate IS NULL
  UNION ALL SELECT metric_name, 'negative_limit' FROM t WHERE threshold_abs < 0 OR threshold_rate < 0
)
SELECT metric_name, issue, CAST(count(*) AS BIGINT) AS rows FROM i GROUP BY 1, 2
