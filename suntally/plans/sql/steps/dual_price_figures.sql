max(h.forecast_kwh) AS max_forecast_kwh, sum(h.revenue_uah)::DOUBLE AS revenue_uah,
sum(h.cost_excess_uah)::DOUBLE AS cost_excess_uah,
100 * sum(h.cost_excess_uah)::DOUBLE / nullif(sum(h.revenue_uah), 0) AS cost_excess_pct,
sum(h.cost_shortage_uah)::DOUBLE AS cost_shortage_uah,
100 * sum(h.cost_shortage_uah)::DOUBLE / nullif(sum(h.revenue_uah), 0) AS cost_shortage_pct,
sum(h.cost_net_uah)::DOUBLE AS cost_net_uah,
100 * sum(h.cost_net_uah)::DOUBLE / nullif(sum(h.revenue_uah), 0) AS cost_net_pct,
1000 * sum(h.cost_net_uah)::DOUBLE / nullif(sum(h.yield_kwh), 0) AS cost_net_per_mwh
