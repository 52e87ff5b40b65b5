WITH grid AS (SELECT * FROM {{steps/sheet_cells}} WHERE folder = 'curtailment_days' AND sheet_no = 1)
SELECT DISTINCT site_id, try_cast(d.cell AS DATE) AS curtailed_date
FROM grid AS d JOIN grid AS h USING (file_id, col_no) JOIN sites ON site = h.cell
WHERE h.row_no = 1 AND d.row_no > 1 AND regexp_full_match(d.cell, '\d{4}-\d\d-\d\d') AND curtailed_date IS NOT NULL
