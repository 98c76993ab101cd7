-- alerts_avg3d: DuckDB statement of the query's result over the input tables.
WITH params AS (SELECT max(run_date) AS run_date FROM quality_daily),
hist AS (SELECT * FROM quality_daily WHERE run_date BETWEEN (SELECT run_date FROM params) - INTERVAL 3 DAY AND (SELECT run_date FROM params)),
long AS (
  SELECT feed_name, run_date, 'raw_row_count' AS metric_name, CAST(raw_row_count AS BIGINT) AS metric_value FROM hist UNION ALL
  SELECT feed_name, run_date, 'clean_row_count' AS metric_name, CAST(clean_row_count AS BIGINT) AS metric_value FROM hist UNION ALL
  SELECT feed_name, run_date, 'customer_id_empty_count' AS metric_name, CAST(customer_id_empty_count AS BIGINT) AS metric_value FROM hist UNION ALL
  SELECT feed_name, run_date, 'raw_duplicate_customer_id_rows' AS metric_name, CAST(raw_duplicate_customer_id_rows AS BIGINT) AS metric_value FROM hist UNION ALL
  SELECT feed_name, run_date, 'raw_created_at_invalid_count' AS metric_name, CAST(raw_created_at_invalid_count AS BIGINT) AS metric_value FROM hist UNION ALL
  SELECT feed_name, run_date, 'clean_created_at_null_count' AS metric_name, CAST(clean_created_at_null_count AS BIGINT) AS metric_value FROM hist UNION ALL
  SELECT feed_name, run_date, 'mart_daily_signups_sum_90d' AS metric_name, CAST(mart_daily_signups_sum_90d AS BIGINT) AS metric_value FROM hist UNION ALL
  SELECT feed_name, run_date, 'mart_latest_cumulative' AS metric_name, CAST(mart_latest_cumulative AS BIGINT) AS metric_value FROM hist
),
based AS (
  SELECT l.feed_name, l.run_date, l.metric_name, l.metric_value,
         (SELECT p.metric_value FROM long p
          WHERE p.feed_name = l.feed_name AND p.metric_name = l.metric_name
            AND p.run_date BETWEEN l.run_date - INTERVAL 3 DAY AND l.run_date - INTERVAL 1 DAY
          ORDER BY p.run_date DESC LIMIT 1) AS prev_value,
         (SELECT avg(p.metric_value) FROM long p
          WHERE p.feed_name = l.feed_name AND p.metric_name = l.metric_name
            AND p.run_date BETWEEN l.run_date - INTERVAL 3 DAY AND l.run_date - INTERVAL 1 DAY) AS avg_3d
  FROM long l
  WHERE l.run_date = (SELECT run_date FROM params)
),
calc AS (
  SELECT *, metric_value - prev_value AS delta_value,
         CAST(metric_value - prev_value AS DOUBLE) / nullif(prev_value, 0) AS change_rate,
         CAST(metric_value AS DOUBLE) - avg_3d AS delta_from_avg,
         (CAST(metric_value AS DOUBLE) - avg_3d) / nullif(avg_3d, 0) AS rate_from_avg
  FROM based
),
judged AS (
  SELECT *,
    CASE WHEN avg_3d IS NULL THEN FALSE
         WHEN metric_name = 'mart_latest_cumulative' THEN FALSE
         ELSE delta_from_avg >= lim_abs OR rate_from_avg >= lim_rate END AS is_spike,
    CASE WHEN avg_3d IS NULL THEN FALSE
         WHEN metric_name = 'mart_latest_cumulative' THEN delta_value < 0
         ELSE -delta_from_avg >= lim_abs OR -rate_from_avg >= lim_rate END AS is_drop
  FROM (SELECT *, CASE WHEN metric_name IN ('raw_row_count', 'clean_row_count') THEN 50 ELSE 5 END AS lim_abs,
         CASE WHEN metric_name IN ('raw_row_count', 'clean_row_count') THEN 0.3 ELSE 1.0 END::DOUBLE AS lim_rate FROM calc)
)
SELECT feed_name, run_date, metric_name, metric_value, prev_value, avg_3d, delta_from_avg, rate_from_avg,
       delta_value, change_rate, is_spike, is_drop, is_spike OR is_drop AS is_anomaly,
       'v2_avg3d' AS rule_version, CAST(50 AS BIGINT) AS threshold_abs, CAST(0.3 AS DOUBLE) AS threshold_rate,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM judged
