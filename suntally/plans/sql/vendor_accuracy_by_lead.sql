WITH issued AS (
    SELECT site_id, supplier, issued_utc, ts_utc, arg_max(value_kwh, vintage_id) AS value_kwh
    FROM {{ingest_vendor_hourly}} AS h JOIN (SELECT vintage_id, supplier FROM vintages) AS v USING (vintage_id)
    WHERE value_kwh IS NOT NULL AND ts_utc >= issued_utc
    GROUP BY ALL
),
pairs AS (
    SELECT site_id, supplier, ((epoch_us(ts_utc) - epoch_us(issued_utc)) // 3600000000)::INT AS lead_hours,
           yield_kwh AS actual, value_kwh, yield_kwh - value_kwh AS error
    FROM issued JOIN {{steps/yields}} AS y USING (site_id, ts_utc)
)
SELECT site_id, supplier, lead_hours, count(*) AS n_pairs, sum(actual)::BIGINT AS yield_kwh,
       sum(value_kwh)::DECIMAL(24,3) AS forecast_kwh, sum(abs(error))::DECIMAL(24,3) AS abs_error_kwh,
       avg(error)::DOUBLE AS bias, avg(abs(error))::DOUBLE AS mae, sqrt(avg(error::DOUBLE ** 2)) AS rmse
FROM pairs GROUP BY ALL
