SELECT site, ts_utc, total_kwh AS yield_kwh, 'v' || revision AS yield_version,
       (curtailed_date IS NOT NULL)::INT AS is_curtailed
FROM {{steps/stored_readings}} AS r JOIN sites USING (site_id)
LEFT JOIN {{ingest_curtailment_days}} AS d ON d.site_id = r.site_id AND curtailed_date = timezone('UTC', ts_utc)::DATE
QUALIFY revision = max(revision) OVER (PARTITION BY r.site_id, month_start)
