WITH grid AS (
    SELECT * FROM {{steps/sheet_rows}} WHERE folder = 'curtailment' AND regexp_full_match(sheet, '\d{4}_\d\d')
),
headers AS (
    SELECT file_id, sheet_no, unnest(cells) AS site, generate_subscripts(cells, 1) AS col_no FROM grid WHERE row_no = 1
),
hours AS (
    SELECT *, try_cast(cells[1] AS DATE) AS local_date, try_cast(cells[2] AS DECIMAL(15,3)) - 1 AS clock_hour
    FROM grid
    WHERE row_no > 1 AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
      AND regexp_full_match(cells[2], '\d+(\.\d{1,3})?')
)
SELECT site_id, ts_utc,
       coalesce(if(regexp_full_match(cells[col_no], '-?\d+(\.\d{1,3})?'),
                   trunc(try_cast(cells[col_no] AS DECIMAL(15,3))), 0), 0)::BIGINT AS curtailed_kwh
FROM hours JOIN {{steps/clock_hours}} AS c USING (local_date, clock_hour)
JOIN headers USING (file_id, sheet_no) JOIN sites USING (site)
WHERE col_no > 2
QUALIFY row_number() OVER (
    PARTITION BY site_id, ts_utc ORDER BY modified_utc DESC, file_id DESC, sheet_no DESC, row_no DESC, col_no DESC
) = 1
