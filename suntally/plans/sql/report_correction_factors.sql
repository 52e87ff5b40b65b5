SELECT site_id, ts_utc, site, strftime(timezone('Europe/Kyiv', ts_utc), '%Y-%m-%d %H:%M') AS local_label,
       real_kwh, raw_kwh, (round_even(100 * real_kwh / nullif(raw_kwh, 0), 0)::BIGINT * 0.01)::DECIMAL(18,2) AS factor
FROM {{steps/real_and_raw}} AS f JOIN sites USING (site_id)
WHERE local_date BETWEEN DATE '2024-04-04' - 31 AND DATE '2024-04-04'
