SELECT site_id, ts_utc, local_date, trunc(value_kwh)::BIGINT AS raw_kwh
FROM forecasts WHERE data_type = 'forecast_applied_raw' AND value_kwh IS NOT NULL
