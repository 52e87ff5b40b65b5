SELECT site_id, ts_utc, local_date, trunc(value_kwh)::BIGINT AS real_kwh
FROM forecasts WHERE data_type = 'forecast_applied_corrected' AND value_kwh IS NOT NULL
