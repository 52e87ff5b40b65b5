WITH lists AS (
    SELECT file_id, site, month_start, list(ts_utc ORDER BY ts_utc) AS timestamps_utc,
           if(count(COLUMNS('.*_v\d')) < count(*), [], list(trunc(COLUMNS('.*_v\d'))::BIGINT ORDER BY ts_utc)) AS "\0"
    FROM {{ingest_metering_csv}} GROUP BY file_id, site, month_start
),
totals AS (
    SELECT *,
           [pair[1] - pair[2] FOR pair IN list_zip(generation_v1, consumption_v1, true)] AS total_v1,
           [pair[1] - pair[2] FOR pair IN list_zip(generation_v2, consumption_v2, true)] AS total_v2,
           [pair[1] - pair[2] FOR pair IN list_zip(generation_v3, consumption_v3, true)] AS total_v3
    FROM lists
)
SELECT file_id, site, month_start,
       len(total_v3) > 0 AND timezone('Europe/Kyiv', timestamps_utc[-1])::DATE = last_day(month_start) AS completed,
       * EXCLUDE (file_id, site, month_start)
FROM totals
