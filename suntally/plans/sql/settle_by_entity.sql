WITH owned AS (
    SELECT s.*, legal_entity FROM {{steps/settled_standard}} AS s JOIN sites USING (site_id)
    WHERE legal_entity IS NOT NULL AND scenario <> 'raw'
),
prices AS {{price_history}},
pairs AS (
    SELECT legal_entity, scenario, ts_utc, sum(yield_kwh)::BIGINT AS yield_kwh,
           sum(forecast_kwh)::BIGINT AS forecast_kwh, sum(revenue_uah) AS revenue_uah
    FROM owned GROUP BY ALL
),
sizes AS (SELECT legal_entity, scenario, local_date, count(DISTINCT site_id) AS n_sites FROM owned GROUP BY ALL)
SELECT * REPLACE ([[steps/whole_kwh]]) FROM (
    SELECT legal_entity, scenario, local_date, n_sites, [[steps/accuracy_figures]], [[steps/dual_price_figures]]
    FROM {{steps/costs}} AS h JOIN sizes USING (legal_entity, scenario, local_date)
    GROUP BY legal_entity, scenario, local_date, n_sites
)
