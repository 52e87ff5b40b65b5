WITH scenarios AS (SELECT * FROM {{steps/whole_replay}} QUALIFY count(*) OVER (PARTITION BY site_id, ts_utc) = 6),
months AS (
    SELECT site_id, month_start, schedule, count(*) AS n_hours, sum(abs(error_kwh))::BIGINT AS abs_error_kwh,
           sum(cost_net_uah)::DECIMAL(24,5) AS cost_net_uah, sum(star_uah)::DECIMAL(24,5) AS star_uah
    FROM {{steps/settled}} GROUP BY ALL
)
SELECT m.*, (b.cost_net_uah - m.cost_net_uah)::DECIMAL(24,5) AS saving_uah
FROM months AS m JOIN (SELECT * FROM months WHERE schedule = '1dah') AS b USING (site_id, month_start)
