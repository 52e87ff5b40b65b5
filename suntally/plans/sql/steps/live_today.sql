SELECT site_id, ts_utc, yield_kwh FROM {{site_live_yield}}
WHERE kind = 'power_meter' AND timezone('Europe/Kyiv', ts_utc)::DATE = DATE '2024-04-04'
