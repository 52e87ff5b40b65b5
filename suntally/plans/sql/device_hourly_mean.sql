WITH hours AS {{stream_device_hourly}},
calendar AS {{steps/calendar}},
kinds AS (
    SELECT 'inverter' AS kind, station_id, device_id FROM devices WHERE starts_with(device_name, 'Inverter')
    UNION ALL SELECT 'power_meter', station_id, device_id FROM devices WHERE ends_with(device_name, 'out')
),
spans AS (
    SELECT kind, station_id, device_id, local_date, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
    FROM kinds JOIN hours USING (station_id, device_id) JOIN calendar USING (ts_utc)
    GROUP BY ALL
)
SELECT kind, device_id, ts_utc, station_id, coalesce(n_samples, 0) AS n_samples,
       coalesce(mean_kw, if(kind = 'inverter', 0, NULL)) AS mean_kw
FROM spans JOIN calendar USING (local_date) LEFT JOIN hours USING (station_id, device_id, ts_utc)
WHERE ts_utc BETWEEN first_ts AND last_ts
