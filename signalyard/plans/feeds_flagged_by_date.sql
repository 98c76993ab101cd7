-- feeds_flagged_by_date: DuckDB statement of the query's result over the input tables.
SELECT run_date, CAST(count(*) AS BIGINT) AS feeds,
       CAST(count(*) FILTER (WHERE alert_raw_zero) AS BIGINT) AS raw_zero,
       CAST(count(*) FILTER (WHERE alert_clean_zero) AS BIGINT) AS clean_zero,
       CAST(count(*) FILTER (WHERE alert_raw_created_at_invalid) AS BIGINT) AS raw_invalid,
       CAST(count(*) FILTER (WHERE alert_clean_created_at_null) AS BIGINT) AS clean_null,
       CAST(count(*) FILTER (WHERE alert_raw_zero OR alert_clean_zero OR alert_raw_created_at_invalid OR alert_clean_created_at_null) AS BIGINT) AS any_flag
FROM quality_daily GROUP BY 1
