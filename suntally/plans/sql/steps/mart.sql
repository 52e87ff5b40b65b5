-- The mart of actual and planned, from each plant's first planned hour on.
WITH mart_hours AS (
    SELECT site_id, ts_utc, yield_kwh AS y, forecast_kwh AS f
    FROM actual FULL JOIN planned USING (site_id, ts_utc)
    QUALIFY ts_utc >= min(if(f IS NULL, NULL, ts_utc)) OVER (PARTITION BY site_id)
)
SELECT * FROM {{steps/mart_columns}}
