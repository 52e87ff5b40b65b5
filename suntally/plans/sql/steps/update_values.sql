SELECT site_id, local_date, update_version, ts_utc, energy, trunc(energy::DECIMAL(24,6) * 1000)::BIGINT AS forecast_kwh
FROM (SELECT *, unnest(timestamps_utc) AS ts_utc, unnest(energy_mwh) AS energy FROM forecast_updates)
WHERE ts_utc IS NOT NULL AND energy IS NOT NULL
