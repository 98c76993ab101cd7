-- suggest_alert_thresholds: DuckDB statement of the query's result over the input tables.
WITH long AS (
  UNPIVOT (SELECT feed_name, run_date, raw_row_count, clean_row_count, customer_id_empty_count, raw_duplicate_customer_id_rows,
                  raw_created_at_invalid_count, clean_created_at_null_count, mart_daily_signups_sum_90d FROM quality_daily)
  ON COLUMNS(* EXCLUDE (feed_name, run_date)) INTO NAME metric_name VALUE metric_value
), compared AS (
  SELECT l.metric_name, l.metric_value,
         (SELECT avg(p.metric_value) FROM long p WHERE p.feed_name = l.feed_name AND p.metric_name = l.metric_name
            AND p.run_date BETWEEN l.run_date - INTERVAL 3 DAY AND l.run_date - INTERVAL 1 DAY) AS avg_3d
  FROM long l
), changes AS (
  SELECT metric_name, abs(metric_value - avg_3d) AS deviation,
         CASE WHEN avg_3d <> 0 THEN abs(metric_value - avg_3d) / abs(avg_3d) END AS rate
  FROM compared WHERE avg_3d IS NOT NULL
), totals AS (
  SELECT metric_name, count(*) AS snapshots, count(rate) AS rates FROM changes GROUP BY metric_name
), limits AS (
  SELECT DISTINCT metric_name, floor(deviation) + 1 AS lim FROM changes UNION SELECT metric_name, 1 FROM totals
), absolute AS (
  SELECT l.metric_name, l.lim FROM limits l JOIN changes c USING (metric_name) JOIN totals t USING (metric_name)
  GROUP BY l.metric_name, l.lim, t.snapshots HAVING 100 * count(*) FILTER (WHERE c.deviation >= l.lim) <= t.snapshots
), relative AS (
  SELECT r.metric_name, r.rate FROM (SELECT DISTINCT metric_name, rate FROM changes WHERE rate IS NOT NULL) r
  JOIN changes c USING (metric_name) JOIN totals t USING (metric_name)
  GROUP BY r.metric_name, r.rate, t.rates HAVING 100 * count(*) FILTER (WHERE c.rate > r.rate) <= t.rates
)
SELECT metric_name, snapshots,
       (SELECT CAST(min(lim) AS BIGINT) FROM absolute a WHERE a.metric_name = t.metric_name) AS threshold_abs,
       (SELECT min(rate) FROM relative r WHERE r.metric_name = t.metric_name) AS threshold_rate
FROM totals t
