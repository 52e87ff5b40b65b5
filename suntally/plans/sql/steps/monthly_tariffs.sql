-- The row of tariff_rows that applies to each plant and month of site_months.
SELECT m.site_id, m.month_start, t.tariff_id, (t.tariff_kop * 0.01)::DECIMAL(14,4) AS tariff_uah
FROM site_months AS m
LEFT JOIN tariff_rows AS t ON t.site_id = m.site_id AND m.month_start BETWEEN t.valid_from AND t.valid_to
QUALIFY row_number() OVER (PARTITION BY m.site_id, m.month_start ORDER BY t.valid_from DESC, t.tariff_id DESC) = 1
