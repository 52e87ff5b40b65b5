WITH latest AS (
    SELECT site_id, r.* FROM {{ingest_metering_csv}} AS r JOIN sites USING (site) JOIN landed_files USING (file_id)
    QUALIFY rank() OVER (PARTITION BY site_id, month_start ORDER BY modified_utc DESC, file_id DESC) = 1
),
kept AS (
    SELECT * FROM (
        SELECT site_id, unnest([1, 2, 3]) AS revision, ts_utc, month_start,
               trunc(unnest([generation_v1, generation_v2, generation_v3]))::BIGINT AS generation_kwh,
               trunc(unnest([consumption_v1, consumption_v2, consumption_v3]))::BIGINT AS consumption_kwh
        FROM latest
    )
    QUALIFY bool_and(generation_kwh - consumption_kwh IS NOT NULL) OVER (PARTITION BY site_id, month_start, revision)
)
SELECT *, generation_kwh - consumption_kwh AS total_kwh,
       bool_or(revision = 3 AND timezone('Europe/Kyiv', ts_utc)::DATE = last_day(month_start))
           OVER (PARTITION BY site_id, month_start) AS completed
FROM kept
UNION ALL BY NAME
SELECT * FROM {{steps/stored_readings}} AS s ANTI JOIN latest USING (site_id, month_start)
