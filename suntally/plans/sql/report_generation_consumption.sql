WITH series AS (SELECT site_id, 'metered' AS scenario, local_date, yield_kwh AS kwh FROM {{metered_yield}})
SELECT * EXCLUDE (scenario) FROM {{steps/day_matrices}}
