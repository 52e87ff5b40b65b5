-- Applies the hub's workbooks to the readings in opening.
WITH delivered AS (
    SELECT site_id, month_start, local_date, modified_utc, w.*
    FROM {{ingest_metering_wide}} AS w JOIN sites USING (zv_code) JOIN landed_files USING (file_id)
    JOIN {{steps/calendar}} AS c USING (ts_utc)
),
latest AS (
    SELECT site_id, revision, ts_utc, month_start, generation_kwh, consumption_kwh, total_kwh FROM delivered
    QUALIFY rank() OVER (PARTITION BY site_id, month_start, revision ORDER BY modified_utc DESC, file_id DESC) = 1
),
flags AS (
    SELECT site_id, month_start, bool_or(revision = 3 AND local_date = last_day(month_start)) AS flag
    FROM (
        SELECT * FROM delivered
        QUALIFY rank() OVER (PARTITION BY site_id, month_start ORDER BY modified_utc DESC, file_id DESC) = 1
    )
    GROUP BY ALL
)
SELECT site_id, revision, ts_utc, month_start, generation_kwh, consumption_kwh, total_kwh,
       coalesce(flag, completed) AS completed
FROM (
    SELECT * FROM latest
    UNION ALL BY NAME SELECT * FROM opening ANTI JOIN latest USING (site_id, month_start, revision)
) AS merged LEFT JOIN flags USING (site_id, month_start)
