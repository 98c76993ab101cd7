-- stale_alert_rows: DuckDB statement of the query's result over the input tables.
SELECT feed_name, run_date, metric_name, rule_version,
       CASE WHEN metric_name NOT IN (SELECT metric_name FROM alert_thresholds WHERE is_enabled) THEN 'not_enabled'
            WHEN rule_version IS DISTINCT FROM 'v2_avg3d_thresholds' THEN 'other_rule' END AS reason
FROM quality_alerts
WHERE metric_name NOT IN (SELECT metric_name FROM alert_thresholds WHERE is_enabled)
   OR rule_version IS DISTINCT FROM 'v2_avg3d_thresholds'
