SELECT *, generation_kwh - consumption_kwh AS total_kwh FROM (
    SELECT site_id, month_start, completed, 1 AS revision, unnest(timestamps_utc) AS ts_utc,
           unnest(generation_v1) AS generation_kwh, unnest(consumption_v1) AS consumption_kwh
    FROM metering_months
    UNION ALL
    SELECT site_id, month_start, completed, 2, unnest(timestamps_utc), unnest(generation_v2), unnest(consumption_v2)
    FROM metering_months
    UNION ALL
    SELECT site_id, month_start, completed, 3, unnest(timestamps_utc), unnest(generation_v3), unnest(consumption_v3)
    FROM metering_months
)
WHERE ts_utc IS NOT NULL AND generation_kwh IS NOT NULL AND consumption_kwh IS NOT NULL
