SELECT site, ts_utc, real_kwh AS forecast_kwh FROM {{steps/real}} AS r JOIN sites USING (site_id)
