SELECT site_id, ts_utc, coalesce(yield_version, kind) AS source, coalesce(m.yield_kwh, l.yield_kwh) AS yield_kwh
FROM {{steps/yields}} AS m
FULL JOIN (SELECT * FROM {{site_live_yield}} WHERE kind = 'power_meter') AS l USING (site_id, ts_utc)
