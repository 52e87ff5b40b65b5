SELECT station_id, device_id,
       timezone('UTC', date_trunc('hour', timezone('UTC', time_metric)) + INTERVAL 30 MINUTE) AS ts_utc,
       count(active_power_kw) AS n_samples, avg(active_power_kw) AS mean_kw, max(received_utc) AS last_received_utc
FROM telemetry WHERE time_metric IS NOT NULL
GROUP BY ALL
