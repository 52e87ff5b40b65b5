WITH scenarios AS {{steps/scaled_raw}},
months AS (
    SELECT site_id, month_start, tenths, count(*) AS n_hours, sum(cost_net_uah)::DECIMAL(24,5) AS cost
    FROM {{steps/settled}} GROUP BY ALL
)
SELECT site_id, month_start, m.n_hours, (m.tenths * 0.1)::DECIMAL(2,1) AS best_factor, m.cost AS best_cost_uah,
       r.cost AS raw_cost_uah, (r.cost - m.cost)::DECIMAL(24,5) AS saving_uah
FROM months AS m JOIN (SELECT * FROM months WHERE tenths = 10) AS r USING (site_id, month_start)
QUALIFY row_number() OVER (PARTITION BY site_id, month_start ORDER BY m.cost, abs(m.tenths - 10), m.tenths) = 1
