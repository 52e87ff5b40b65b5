WITH prices AS {{load_market_prices}},
readings AS {{load_metering_hub}},
yields AS {{steps/settlement_yield}},
pairs AS (SELECT * FROM {{steps/standard_scenarios}} AS s JOIN yields USING (site_id, ts_utc)),
site_months AS (SELECT DISTINCT site_id, month_start FROM yields),
tariff_rows AS (SELECT * FROM tariffs),
settled AS (
    SELECT c.*, tariff_uah, yield_kwh * tariff_uah AS revenue_uah
    FROM {{steps/costs}} AS c JOIN {{steps/monthly_tariffs}} AS t USING (site_id, month_start)
)
SELECT * REPLACE ([[steps/whole_kwh]]) FROM {{steps/daily_statement}}
