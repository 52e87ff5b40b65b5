-- Lays out mart_hours, which has the yield as y and the forecast as f.
SELECT site, timezone('UTC', ts_utc)::DATE AS utc_date, (hour(timezone('UTC', ts_utc)) + 1)::INT AS utc_hour,
       latitude, longitude, region, cluster_no, capacity_dc, grid_capacity, ts_utc,
       strftime(timezone('Europe/Kyiv', ts_utc), '%Y-%m-%dT%H:%M+0')
           || date_diff('hour', timezone('UTC', ts_utc), timezone('Europe/Kyiv', ts_utc)) || '00' AS datetime_tz,
       coalesce(y, 0) AS yield_kwh, coalesce(f, 0) AS forecast_kwh, coalesce(y - f, 0) AS error_kwh,
       if(y > f, y - f, 0) AS error_positive, if(y < f, y - f, 0) AS error_negative,
       coalesce(abs(y - f), 0) AS error_abs, if(y < f, 'negative', 'positive') AS error_type
FROM mart_hours JOIN {{steps/site_attributes}} AS s USING (site_id)
