WITH replayed AS (
    SELECT site_id, ts_utc, max(forecast_kwh) FILTER (schedule = '1dah') AS day_ahead_kwh,
           max(forecast_kwh) FILTER (schedule = 'restored') AS restored_kwh
    FROM {{steps/whole_replay}} GROUP BY ALL
)
SELECT site_id, ts_utc, site, yield_kwh, real_kwh, day_ahead_kwh, restored_kwh
FROM {{steps/yields}} AS y JOIN {{steps/real}} AS r USING (site_id, ts_utc)
JOIN sites USING (site_id) LEFT JOIN replayed USING (site_id, ts_utc)
