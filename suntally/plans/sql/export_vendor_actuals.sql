SELECT site, strftime(timezone('UTC', ts_utc) - INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M+0000') AS date_time,
       yield_kwh * 1000 AS power_watt
FROM {{steps/yields}} AS y JOIN sites USING (site_id)
