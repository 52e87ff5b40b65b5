WITH whole AS MATERIALIZED (SELECT * FROM telemetry UNION ALL BY NAME SELECT * FROM {{steps/added_samples}}),
touched AS MATERIALIZED (
    WITH telemetry AS (SELECT * FROM whole) SELECT DISTINCT site_id, kind, local_date FROM {{steps/site_device_hours}}
),
hours AS MATERIALIZED (
    SELECT site_id, kind, ts_utc, yield_kwh AS y, real_kwh AS f, coalesce(n_landed, 0) AS n_landed
    FROM {{load_telemetry}} AS l
    FULL JOIN (SELECT * FROM {{steps/real}} AS r JOIN touched USING (site_id, local_date)) AS p
    USING (site_id, kind, ts_utc)
),
shown AS (
    (WITH mart_hours AS (FROM hours WHERE kind = 'inverter') SELECT 'inverter' AS kind, * FROM {{steps/mart_columns}})
    UNION ALL
    (WITH mart_hours AS (FROM hours WHERE kind = 'power_meter') SELECT 'power_meter', * FROM {{steps/mart_columns}})
)
SELECT site, shown.* EXCLUDE (site), n_landed
FROM shown JOIN (SELECT site, kind, ts_utc, n_landed FROM hours JOIN sites USING (site_id)) USING (site, kind, ts_utc)
