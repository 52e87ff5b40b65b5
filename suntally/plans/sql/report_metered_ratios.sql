SELECT site_id, ts_utc, site, strftime(timezone('Europe/Kyiv', ts_utc), '%Y-%m-%d %H:%M') AS local_label,
       (round_even(100 * yield_kwh / nullif(real_kwh, 0), 0)::BIGINT * 0.01)::DECIMAL(18,2) AS real_ratio,
       (round_even(100 * yield_kwh / nullif(raw_kwh, 0), 0)::BIGINT * 0.01)::DECIMAL(18,2) AS raw_ratio,
       (round_even(100 * real_kwh / nullif(raw_kwh, 0), 0)::BIGINT * 0.01)::DECIMAL(18,2) AS factor
FROM {{steps/real_and_raw}} AS f JOIN {{steps/yields}} AS y USING (site_id, ts_utc) JOIN sites USING (site_id)
