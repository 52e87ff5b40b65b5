SELECT portfolio, month_start, count(DISTINCT site_id) AS n_sites, count(*) AS n_hours,
       sum(h.yield_kwh)::BIGINT AS yield_kwh, sum(h.revenue_uah)::DOUBLE AS revenue_uah,
       sum(h.cost_net_uah)::DOUBLE AS cost_net_uah, sum(h.star_uah)::DOUBLE AS star_uah,
       1000 * sum(h.cost_net_uah)::DOUBLE / nullif(sum(h.yield_kwh), 0) AS cost_net_per_mwh
FROM {{steps/settled_real}} AS h JOIN {{resolve_portfolios}} AS p USING (site_id)
GROUP BY ALL
