-- From readings, revision 2 of each plant-month that has it, else revision 1.
SELECT site_id, month_start, ts_utc, 'v' || revision AS yield_version, total_kwh AS yield_kwh
FROM readings
WHERE revision <= 2
QUALIFY revision = max(revision) OVER (PARTITION BY site_id, month_start)
