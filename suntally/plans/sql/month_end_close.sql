WITH prices AS {{load_market_prices}},
tariff_rows AS {{load_tariffs}},
opening AS {{load_metering_csv}},
readings AS {{steps/with_hub_files}},
pairs AS (
    SELECT y.*, real_kwh AS forecast_kwh
    FROM {{steps/settlement_yield}} AS y JOIN {{steps/real}} AS r USING (site_id, ts_utc)
),
site_months AS (
    SELECT site_id, month_start, yield_version, count(*) AS n_hours, sum(yield_kwh)::BIGINT AS yield_kwh,
           sum(cost_net_uah)::DOUBLE AS cost_net_uah, sum(star_uah)::DOUBLE AS star_uah
    FROM {{steps/costs}} GROUP BY ALL
),
previous AS (
    SELECT site_id, month_start, sum(cost_net_uah)::DOUBLE AS previous_cost_net_uah
    FROM {{steps/settled_real}} GROUP BY ALL
)
SELECT site_id, month_start, yield_version, n_hours, yield_kwh, (yield_kwh * tariff_uah)::DOUBLE AS revenue_uah,
       cost_net_uah, star_uah, previous_cost_net_uah
FROM site_months JOIN {{steps/monthly_tariffs}} AS t USING (site_id, month_start)
LEFT JOIN previous USING (site_id, month_start)
