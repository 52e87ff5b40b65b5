SELECT site_id, local_date, ts_utc, forecast_kwh FROM {{steps/update_values}} WHERE update_version = 0
