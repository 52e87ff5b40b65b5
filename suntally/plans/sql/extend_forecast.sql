WITH stored AS {{steps/real}},
coming AS (
    SELECT site_id, last_day + unnest([1, 2, 3]) AS local_date
    FROM (SELECT site_id, max(local_date) AS last_day FROM stored GROUP BY site_id)
)
SELECT site_id, ts_utc, 'real' AS origin, real_kwh AS forecast_kwh FROM stored
UNION ALL
SELECT site_id, ts_utc, 'update', coalesce(forecast_kwh, 0)
FROM coming JOIN {{steps/calendar}} AS c USING (local_date) LEFT JOIN {{overlay_updates}} AS u USING (site_id, ts_utc)
