WITH base AS (
    SELECT * FROM {{forecast_scenarios}} WHERE scenario IN ('real', 'zero')
    UNION ALL SELECT * FROM {{steps/whole_replay}} WHERE schedule = 'restored'
),
scenarios AS (
    SELECT * FROM base WHERE scenario <> 'zero'
    UNION ALL
    SELECT site_id, scenario || '_curtailed', ts_utc, forecast_kwh - coalesce(curtailed_kwh, 0)
    FROM base LEFT JOIN {{ingest_curtailment}} AS c USING (site_id, ts_utc)
),
settled AS {{steps/settled}}
SELECT * REPLACE ([[steps/whole_kwh]]) FROM {{steps/daily_statement}}
