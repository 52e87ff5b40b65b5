WITH ratios AS (
    SELECT * FROM {{report_metered_ratios}}
    WHERE left(local_label, 10)::DATE BETWEEN DATE '2024-04-04' - 31 AND DATE '2024-04-04'
),
cells AS (
    SELECT 'factor' AS matrix, site_id, ts_utc, local_label, site, factor AS cell_value
    FROM {{report_correction_factors}}
    UNION ALL SELECT 'real_ratio', site_id, ts_utc, local_label, site, real_ratio FROM ratios
    UNION ALL SELECT 'raw_ratio', site_id, ts_utc, local_label, site, raw_ratio FROM ratios
)
SELECT matrix, dense_rank() OVER (PARTITION BY matrix ORDER BY ts_utc)::INT AS row_no,
       dense_rank() OVER (PARTITION BY matrix ORDER BY site_id)::INT AS col_no, local_label, site, cell_value
FROM cells
QUALIFY cell_value IS NOT NULL
