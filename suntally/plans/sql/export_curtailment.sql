WITH curtailed AS {{ingest_curtailment}},
months AS (SELECT DISTINCT site_id, month_start FROM curtailed JOIN {{steps/calendar}} AS c USING (ts_utc))
SELECT site_id, ts_utc, site, coalesce(curtailed_kwh, 0) AS curtailed_kwh
FROM months JOIN {{steps/stored_prices}} AS p USING (month_start)
JOIN sites USING (site_id) LEFT JOIN curtailed USING (site_id, ts_utc)
