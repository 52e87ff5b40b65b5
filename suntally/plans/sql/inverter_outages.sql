WITH producing AS (SELECT * FROM {{device_hourly_mean}} WHERE kind = 'inverter' AND round(mean_kw, 6) > 0),
working AS (
    SELECT station_id, ts_utc, median(mean_kw) AS typical_kw,
           row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC) AS from_end
    FROM producing GROUP BY station_id, ts_utc
),
idle AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY device_id ORDER BY ts_utc DESC) AS outage
    FROM devices JOIN working USING (station_id) ANTI JOIN producing USING (device_id, ts_utc)
    WHERE starts_with(device_name, 'Inverter')
)
SELECT device_id, min(ts_utc) AS first_ts_utc, station_id, max(ts_utc) AS last_ts_utc, count(*) AS n_hours,
       sum(typical_kw) AS missing_kwh, min(from_end) = 1 AS is_ongoing
FROM idle GROUP BY station_id, device_id, outage
