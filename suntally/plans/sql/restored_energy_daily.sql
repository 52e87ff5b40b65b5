SELECT site_id, local_date, site, legal_entity, yield_version, count(*) AS n_hours,
       sum(yield_kwh)::BIGINT AS yield_kwh, sum(forecast_kwh)::BIGINT AS forecast_kwh
FROM {{metered_yield}} AS y JOIN {{steps/whole_replay}} AS r USING (site_id, ts_utc) JOIN sites USING (site_id)
WHERE schedule = 'restored'
GROUP BY ALL
