-- Every hour of the years that the data can fall in, with its place in the local day.
SELECT ts_utc, local_ts, local_ts::DATE AS local_date, date_trunc('month', local_ts)::DATE AS month_start,
       (row_number() OVER (PARTITION BY local_ts::DATE ORDER BY ts_utc))::INT AS hour_no,
       (count(*) OVER (PARTITION BY local_ts::DATE))::INT AS day_hours
FROM (
    SELECT timezone('UTC', naive) AS ts_utc, timezone('Europe/Kyiv', timezone('UTC', naive)) AS local_ts
    FROM range(TIMESTAMP '2021-12-31 22:30:00', TIMESTAMP '2026-12-31 22:00:00', INTERVAL 1 HOUR) AS hours(naive)
)
