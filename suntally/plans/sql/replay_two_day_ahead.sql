WITH choices AS (
    SELECT site_id, local_date, vintage_id
    FROM (SELECT DISTINCT site_id, local_date FROM forecasts) AS d JOIN vintages USING (site_id)
    WHERE timezone('UTC', issued_utc) < (local_date - 2) + INTERVAL 22 HOUR AND from_date <= local_date - 1
    QUALIFY row_number() OVER (PARTITION BY site_id, local_date ORDER BY issued_utc DESC, vintage_id DESC) = 1
),
offers AS (
    SELECT vintage_id, ts_utc, local_date, value_kwh
    FROM {{ingest_vendor_hourly}} AS v JOIN {{steps/calendar}} AS c USING (ts_utc)
)
SELECT site_id, ts_utc, local_date, vintage_id, value_kwh AS forecast_kwh
FROM choices JOIN offers USING (vintage_id, local_date)
WHERE value_kwh IS NOT NULL
