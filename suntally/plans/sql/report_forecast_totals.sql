WITH series AS (
    SELECT site_id, 'real' AS scenario, local_date, real_kwh AS kwh FROM {{steps/real}}
    UNION ALL SELECT site_id, 'raw', local_date, raw_kwh FROM {{steps/raw}}
)
SELECT * FROM {{steps/day_matrices}}
