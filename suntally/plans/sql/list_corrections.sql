SELECT correction_id, site_id, site, correction_type, factor, level_kw, correction_date, from_utc, to_utc,
       correction_date = DATE '2024-04-04' AS on_date
FROM {{record_corrections}} AS c JOIN sites USING (site_id)
WHERE is_valid AND correction_date >= DATE '2024-04-04'
