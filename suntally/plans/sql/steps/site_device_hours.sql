SELECT site_id, h.*, timezone('Europe/Kyiv', ts_utc)::DATE AS local_date
FROM {{device_hourly_mean}} AS h JOIN devices USING (device_id) JOIN sites USING (w_code)
