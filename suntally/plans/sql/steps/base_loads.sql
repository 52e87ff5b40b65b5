-- The list of monthly loads that each plant has in force from each update date on.
SELECT site_id, entry.update_date AS update_date, entry.loads_kwh AS loads_kwh
FROM (SELECT site_id, unnest(base_loads) AS entry, generate_subscripts(base_loads, 1) AS position FROM sites)
WHERE entry.update_date IS NOT NULL
QUALIFY position = max(position) OVER (PARTITION BY site_id, entry.update_date)
