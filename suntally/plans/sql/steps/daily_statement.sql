-- Sums the hours of settled up by day.
SELECT site_id, scenario, local_date, site, legal_entity, yield_version, h.tariff_uah::DOUBLE AS tariff_uah,
       [[steps/accuracy_figures]], [[steps/dual_price_figures]], [[steps/single_price_figures]]
FROM settled AS h JOIN sites USING (site_id)
GROUP BY site_id, scenario, local_date, site, legal_entity, yield_version, h.tariff_uah
