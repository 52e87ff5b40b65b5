WITH scenarios AS (
    SELECT * FROM {{forecast_scenarios}}
    UNION ALL SELECT site_id, '1_dah', ts_utc, forecast_kwh FROM {{steps/whole_replay}} WHERE schedule = '1dah'
    UNION ALL
    SELECT site_id, if(tenths < 10, 'decreased_', 'increased_') || abs(100 - 10 * tenths), ts_utc, forecast_kwh
    FROM {{steps/scaled_raw}} WHERE tenths <> 10
),
settled AS {{steps/settled}}
SELECT * REPLACE ([[steps/whole_kwh]]) FROM {{steps/daily_statement}}
