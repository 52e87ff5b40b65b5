SELECT * REPLACE ([[steps/whole_kwh]]) FROM (
    SELECT site_id, scenario, month_start, min(local_date) AS first_date, max(local_date) AS last_date,
           site, legal_entity, yield_version, h.tariff_uah::DOUBLE AS tariff_uah,
           [[steps/accuracy_figures]], [[steps/dual_price_figures]], [[steps/single_price_figures]]
    FROM {{steps/settled_standard}} AS h JOIN sites USING (site_id)
    GROUP BY site_id, scenario, month_start, site, legal_entity, yield_version, h.tariff_uah
)
