-- The naive forecast is taken from yields.
SELECT site_id, 'real' AS scenario, ts_utc, real_kwh AS forecast_kwh FROM {{steps/real}}
UNION ALL SELECT site_id, 'raw', ts_utc, raw_kwh FROM {{steps/raw}}
UNION ALL SELECT site_id, 'zero', ts_utc, 0 FROM {{steps/real}}
UNION ALL (
    SELECT site_id, 'naive', ts_utc, lag(yield_kwh, 48) OVER (PARTITION BY site_id ORDER BY ts_utc) AS earlier
    FROM yields QUALIFY earlier IS NOT NULL
)
