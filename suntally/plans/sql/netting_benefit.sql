WITH owned AS (
    SELECT s.*, legal_entity FROM {{steps/settled_real}} AS s JOIN sites USING (site_id) WHERE legal_entity IS NOT NULL
),
prices AS {{price_history}},
pairs AS (
    SELECT legal_entity, month_start, ts_utc,
           sum(yield_kwh)::BIGINT AS yield_kwh, sum(forecast_kwh)::BIGINT AS forecast_kwh
    FROM owned GROUP BY ALL
),
separate AS (
    SELECT legal_entity, month_start, count(DISTINCT site_id) AS n_sites,
           sum(cost_net_uah)::DECIMAL(24,5) AS separate_cost_uah
    FROM owned GROUP BY ALL
),
netted AS (
    SELECT legal_entity, month_start, sum(cost_net_uah)::DECIMAL(24,5) AS netted_cost_uah
    FROM {{steps/costs}} GROUP BY ALL
)
SELECT *, (separate_cost_uah - netted_cost_uah)::DECIMAL(24,5) AS saving_uah
FROM separate JOIN netted USING (legal_entity, month_start)
