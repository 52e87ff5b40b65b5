-- Settles scenarios against the stored metering, prices and tariffs.
WITH prices AS {{price_history}},
pairs AS (SELECT * FROM scenarios JOIN {{steps/yields}} AS y USING (site_id, ts_utc))
SELECT c.*, tariff_uah, yield_kwh * tariff_uah AS revenue_uah
FROM {{steps/costs}} AS c JOIN {{tariff_lookup}} AS t USING (site_id, month_start)
