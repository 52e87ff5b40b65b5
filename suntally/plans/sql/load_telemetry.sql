WITH added AS MATERIALIZED {{steps/added_samples}},
whole AS (SELECT * FROM telemetry UNION ALL BY NAME SELECT * FROM added),
live AS (WITH telemetry AS (SELECT * FROM whole) SELECT * FROM {{site_live_yield}}),
landed AS (
    SELECT site_id, kind, to_timestamp(floor(epoch(time_metric) / 3600) * 3600 + 1800) AS ts_utc, count(*) AS n_landed
    FROM added JOIN devices USING (station_id, device_id) JOIN sites USING (w_code)
    JOIN (VALUES ('inverter', 'Inverter%'), ('power_meter', '%out')) AS kinds(kind, pattern) ON device_name LIKE pattern
    GROUP BY ALL
)
SELECT live.*, coalesce(n_landed, 0) AS n_landed FROM live LEFT JOIN landed USING (site_id, kind, ts_utc)
