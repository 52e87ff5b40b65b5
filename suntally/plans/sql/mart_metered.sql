WITH actual AS {{steps/yields}}, planned AS (SELECT site_id, ts_utc, real_kwh AS forecast_kwh FROM {{steps/real}})
SELECT * FROM {{steps/mart}}
