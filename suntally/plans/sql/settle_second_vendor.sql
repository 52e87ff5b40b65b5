WITH scenarios AS (
    SELECT site_id, 'second_vendor' AS scenario, ts_utc, forecast_kwh::DECIMAL(19,5) AS forecast_kwh
    FROM {{ingest_vendor_quarter_hour}} WHERE horizon = '1_hah'
),
settled AS {{steps/settled}}
SELECT * REPLACE ([[steps/fractional_kwh]]) FROM {{steps/daily_statement}}
