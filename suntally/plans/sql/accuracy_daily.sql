WITH pairs AS (
    SELECT s.*, site, yield_version, yield_kwh, tariff_uah::DOUBLE / nullif(uah_per_eur, 0) AS tariff_eur
    FROM {{forecast_scenarios}} AS s JOIN {{steps/yields}} AS y USING (site_id, ts_utc)
    JOIN sites USING (site_id)
    JOIN {{tariff_lookup}} AS t USING (site_id, month_start)
    LEFT JOIN price_months USING (month_start)
)
SELECT * REPLACE ([[steps/whole_kwh]]) FROM (
    SELECT site_id, scenario, local_date, site, yield_version, tariff_eur, sum(h.yield_kwh) * tariff_eur AS revenue_eur,
           [[steps/accuracy_figures]]
    FROM {{steps/errors}} AS h
    GROUP BY site_id, scenario, local_date, site, yield_version, tariff_eur
)
