SELECT vintage_id, v.site_id, supplier, file_name,
       CASE WHEN count(body) = 0 THEN 'missing' WHEN count(ts_utc) = 0 THEN 'rejected' ELSE 'loaded' END AS status,
       count(ts_utc) AS n_stamps, count(value_kwh) AS n_values, min(ts_utc) AS first_ts_utc, max(ts_utc) AS last_ts_utc,
       sum(value_kwh)::DECIMAL(24,3) AS total_kwh
FROM vintages AS v LEFT JOIN {{ingest_vendor_hourly}} AS h USING (vintage_id)
GROUP BY vintage_id, v.site_id, supplier, file_name
