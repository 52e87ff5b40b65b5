WITH hours AS {{steps/site_device_hours}},
days AS (SELECT site_id, kind, local_date, count(DISTINCT device_id) AS n_devices FROM hours GROUP BY ALL)
SELECT site_id, kind, ts_utc, n_devices, round_even(round(sum(mean_kw), 6), 0)::BIGINT AS yield_kwh
FROM hours JOIN days USING (site_id, kind, local_date)
GROUP BY site_id, kind, ts_utc, n_devices
HAVING count(mean_kw) = n_devices AND yield_kwh <> 0
