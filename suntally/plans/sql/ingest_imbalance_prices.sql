WITH filled AS (
    SELECT file_id, file_name, row_no, cells[3] AS price, try_cast(cells[3] AS DECIMAL(12,2)) AS imsp,
           last_value(if(trim(cells[1]) = '', NULL, cells[1]) IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_no)
               AS day
    FROM {{steps/sheet_rows}} WHERE folder = 'imbalance_prices' AND sheet_no = 1 AND row_no > 3
),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY file_id, day ORDER BY row_no) AS hour_no,
           count(*) OVER (PARTITION BY file_id, day) AS day_hours
    FROM filled WHERE regexp_full_match(price, '-?\d+(\.\d{1,2})?') AND imsp IS NOT NULL
)
SELECT file_id, ts_utc, month_start, imsp
FROM counted JOIN (SELECT *, local_date::VARCHAR AS day FROM {{steps/calendar}}) AS c USING (day, hour_no, day_hours)
WHERE right(file_name, 12) = strftime(month_start, '%m.%Y.xlsx')
