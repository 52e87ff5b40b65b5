-- The samples of each response's latest poll that the telemetry lacks.
WITH polled AS MATERIALIZED (
    SELECT station_id, device_id, time_metric, active_power_kw, modified_utc AS received_utc, file_id
    FROM {{ingest_telemetry}} AS s JOIN landed_files USING (file_id)
    QUALIFY rank() OVER (PARTITION BY file_name ORDER BY modified_utc DESC, file_id DESC) = 1
)
SELECT * FROM polled ANTI JOIN telemetry USING (station_id, device_id, time_metric)
