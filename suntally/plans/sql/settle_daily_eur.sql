SELECT site_id, local_date, count(*) AS n_hours, uah_per_eur,
       tariff_uah::DOUBLE / nullif(uah_per_eur, 0) AS tariff_eur,
       sum(revenue_uah)::DOUBLE / nullif(uah_per_eur, 0) AS revenue_eur,
       sum(cost_net_uah)::DOUBLE / nullif(uah_per_eur, 0) AS cost_net_eur,
       sum(star_uah)::DOUBLE / nullif(uah_per_eur, 0) AS star_eur
FROM {{steps/settled_real}} AS s JOIN (SELECT month_start, uah_per_eur FROM price_months) AS r USING (month_start)
GROUP BY site_id, local_date, uah_per_eur, tariff_uah
