sum(h.star_uah)::DOUBLE AS star_uah, 100 * sum(h.star_uah)::DOUBLE / nullif(sum(h.revenue_uah), 0) AS star_pct,
sum(h.star_positive_uah)::DOUBLE AS star_positive_uah,
100 * sum(h.star_positive_uah)::DOUBLE / nullif(sum(h.revenue_uah), 0) AS star_positive_pct,
sum(h.star_negative_uah)::DOUBLE AS star_negative_uah,
100 * sum(h.star_negative_uah)::DOUBLE / nullif(sum(h.revenue_uah), 0) AS star_negative_pct,
1000 * sum(h.star_uah)::DOUBLE / nullif(sum(h.yield_kwh), 0) AS star_per_mwh
