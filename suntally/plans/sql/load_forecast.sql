WITH batch AS (
    SELECT site_id, 'forecast_applied_corrected' AS data_type, local_date, hour_no, ts_utc, forecast_kwh
    FROM {{overlay_updates}} AS o JOIN {{steps/calendar}} AS c USING (local_date, ts_utc)
    WHERE update_version IS NOT NULL
)
SELECT site_id, data_type, local_date, hour_no, coalesce(b.ts_utc, f.ts_utc) AS ts_utc,
       coalesce(forecast_kwh, value_kwh)::DECIMAL(15,3) AS value_kwh, if(f.ts_utc IS NULL, 'kWh', units) AS units,
       if(b.ts_utc IS NULL, updated_utc, TIMESTAMPTZ '2024-04-05 00:00:00+00') AS updated_utc
FROM forecasts AS f FULL JOIN batch AS b USING (site_id, data_type, local_date, hour_no)
