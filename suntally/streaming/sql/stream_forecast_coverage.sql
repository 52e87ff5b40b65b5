WITH covered AS (
    SELECT site_id, data_type, ts_utc,
           epoch(ts_utc)::BIGINT // 3600 - dense_rank() OVER (PARTITION BY site_id, data_type ORDER BY ts_utc) AS run
    FROM forecasts WHERE value_kwh IS NOT NULL
)
SELECT site_id, data_type, min(ts_utc) AS first_ts_utc, max(ts_utc) AS last_ts_utc, count(DISTINCT ts_utc) AS n_hours,
       lead(run) OVER (PARTITION BY site_id, data_type ORDER BY run) - run AS gap_hours
FROM covered GROUP BY site_id, data_type, run
