-- metric_baselines: DuckDB statement of the query's result over the input tables.
WITH long AS (
  SELECT feed_name, run_date, 'raw_row_count' AS metric_name, CAST(raw_row_count AS BIGINT) AS metric_value FROM quality_daily UNION ALL
  SELECT feed_name, run_date, 'clean_row_count' AS metric_name, CAST(clean_row_count AS BIGINT) AS metric_value FROM quality_daily UNION ALL
  SELECT feed_name, run_date, 'customer_id_empty_count' AS metric_name, CAST(customer_id_empty_count AS BIGINT) AS metric_value FROM quality_daily UNION ALL
  SELECT feed_name, run_date, 'raw_duplicate_customer_id_rows' AS metric_name, CAST(raw_duplicate_customer_id_rows AS BIGINT) AS metric_value FROM quality_daily UNION ALL
  SELECT feed_name, run_date, 'raw_created_at_invalid_count' AS metric_name, CAST(raw_created_at_invalid_count AS BIGINT) AS metric_value FROM quality_daily UNION ALL
  SELECT feed_name, run_date, 'clean_created_at_null_count' AS metric_name, CAST(clean_created_at_null_count AS BIGINT) AS metric_value FROM quality_daily UNION ALL
  SELECT feed_name, run_date, 'mart_daily_signups_sum_90d' AS metric_name, CAST(mart_daily_signups_sum_90d AS BIGINT) AS metric_value FROM quality_daily UNION ALL
  SELECT feed_name, run_date, 'mart_latest_cumulative' AS metric_name, CAST(mart_latest_cumulative AS BIGINT) AS metric_value FROM quality_daily
)
SELECT l.feed_name, l.run_date, l.metric_name, l.metric_value,
       (SELECT p.metric_value FROM long p WHERE p.feed_name = l.feed_name AND p.metric_name = l.metric_name
          AND p.run_date BETWEEN l.run_date - INTERVAL 3 DAY AND l.run_date - INTERVAL 1 DAY ORDER BY p.run_date DESC LIMIT 1) AS prev_value,
       (SELECT p.metric_value FROM long p WHERE p.feed_name = l.feed_name AND p.metric_name = l.metric_name
          AND p.run_date = l.run_date - INTERVAL 1 DAY) AS prev_day_value,
       (SELECT avg(p.metric_value) FROM long p WHERE p.feed_name = l.feed_name AND p.metric_name = l.metric_name
          AND p.run_date BETWEEN l.run_date - INTERVAL 3 DAY AND l.run_date - INTERVAL 1 DAY) AS avg_3d
FROM long l
