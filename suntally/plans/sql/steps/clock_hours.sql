-- The stamp of each local clock hour that exists; the repeated one takes its earlier instant.
SELECT local_date, month_start, hour(local_ts) AS clock_hour, min(ts_utc) AS ts_utc
FROM {{steps/calendar}}
GROUP BY ALL
