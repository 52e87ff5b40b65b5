-- The replay before the base load is added.
WITH choices AS (
    SELECT * FROM {{asof_vintage}}
    QUALIFY first_value(vintage_id) OVER (PARTITION BY site_id, local_date, schedule ORDER BY cutoff_utc) IS NOT NULL
),
offers AS (
    SELECT vintage_id, ts_utc, local_date, month_start, hour_no, value_kwh
    FROM {{ingest_vendor_hourly}} AS v JOIN {{steps/calendar}} AS c USING (ts_utc)
    WHERE value_kwh IS NOT NULL
)
SELECT * FROM choices JOIN offers USING (vintage_id, local_date)
WHERE ts_utc >= first_ts_utc
QUALIFY row_number() OVER (PARTITION BY site_id, schedule, ts_utc ORDER BY cutoff_utc DESC) = 1
