WITH hours AS (
    SELECT site_id, ts_utc, max(cost_net_uah) FILTER (scenario = 'real') AS real_cost,
           max(cost_net_uah) FILTER (scenario = 'raw') AS raw_cost
    FROM {{steps/settled_standard}}
    GROUP BY ALL HAVING real_cost IS NOT NULL AND raw_cost IS NOT NULL
)
SELECT correction_id, request_id, c.site_id, count(ts_utc) AS n_hours,
       coalesce(sum(real_cost), 0)::DECIMAL(24,5) AS real_cost_uah,
       coalesce(sum(raw_cost), 0)::DECIMAL(24,5) AS raw_cost_uah,
       coalesce(sum(raw_cost - real_cost), 0)::DECIMAL(24,5) AS saving_uah
FROM {{record_corrections}} AS c
LEFT JOIN hours AS h ON h.site_id = c.site_id AND ts_utc >= from_utc AND ts_utc < to_utc
WHERE is_valid
GROUP BY ALL
