WITH scenarios AS (SELECT site_id, ts_utc, real_kwh AS forecast_kwh FROM {{steps/real}}) SELECT * FROM {{steps/settled}}
