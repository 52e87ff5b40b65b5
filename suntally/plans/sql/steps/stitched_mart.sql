-- The mart with the metering continued by live.
WITH actual AS (
    SELECT site_id, ts_utc, coalesce(m.yield_kwh, live.yield_kwh) AS yield_kwh
    FROM {{steps/yields}} AS m FULL JOIN live USING (site_id, ts_utc)
),
planned AS {{extend_forecast}}
SELECT * FROM {{steps/mart}}
