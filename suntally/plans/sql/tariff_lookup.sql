WITH site_months AS (SELECT site_id, month_start FROM metering_months), tariff_rows AS (SELECT * FROM tariffs)
SELECT * FROM {{steps/monthly_tariffs}}
