WITH scenarios AS (
    SELECT site_id, schedule AS scenario, ts_utc, forecast_kwh FROM {{steps/whole_replay}} WHERE schedule = 'pro'
),
settled AS {{steps/settled}}
SELECT * REPLACE ([[steps/whole_kwh]]) FROM {{steps/daily_statement}}
