WITH prices AS {{price_history}},
pairs AS (
    SELECT site_id, month_start, revision, ts_utc, total_kwh AS yield_kwh, real_kwh AS forecast_kwh
    FROM {{steps/stored_readings}} AS m JOIN {{steps/real}} AS r USING (site_id, ts_utc)
),
months AS (
    SELECT site_id, month_start, revision, count(*) AS n_hours, sum(yield_kwh)::BIGINT AS yield_kwh,
           sum(cost_net_uah)::DECIMAL(24,5) AS cost_net_uah
    FROM {{steps/costs}} GROUP BY ALL
)
SELECT *, yield_kwh - lag(yield_kwh) OVER revisions AS yield_change_kwh,
       (cost_net_uah - lag(cost_net_uah) OVER revisions)::DECIMAL(24,5) AS cost_change_uah
FROM months
WINDOW revisions AS (PARTITION BY site_id, month_start ORDER BY revision)
