WITH fresh AS (
    WITH actual AS {{steps/live_today}},
    planned AS (
        SELECT site_id, ts_utc, real_kwh AS forecast_kwh FROM {{steps/real}}
        WHERE local_date BETWEEN DATE '2024-04-04' AND DATE '2024-05-07'
    )
    SELECT * FROM {{steps/mart}}
)
SELECT * FROM fresh
UNION ALL SELECT * FROM {{mart_metered}} AS stored ANTI JOIN fresh USING (site, utc_date, utc_hour)
