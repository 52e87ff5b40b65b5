-- SQL cannot open a workbook, so this starts from buyer_hours, the buyer's forecast as already read.
WITH scenarios AS (SELECT * REPLACE (forecast_kwh::DECIMAL(19,3) AS forecast_kwh) FROM buyer_hours),
settled AS {{steps/settled}}
SELECT * REPLACE ([[steps/fractional_kwh]]) FROM {{steps/daily_statement}}
