WITH grid AS (
    SELECT * FROM {{steps/sheet_rows}} WHERE regexp_full_match(folder, 'metering_hub/v[123]') AND sheet_no = 1
),
labels AS (
    SELECT file_id, col_no, day, row_number() OVER (PARTITION BY file_id, day ORDER BY col_no) AS hour_no,
           count(*) OVER (PARTITION BY file_id, day) AS day_hours
    FROM (SELECT file_id, unnest(cells)[:10] AS day, generate_subscripts(cells, 1) AS col_no FROM grid WHERE row_no = 1)
    WHERE col_no >= 5
),
stamps AS (
    SELECT file_id, col_no, ts_utc
    FROM labels JOIN (SELECT *, strftime(local_date, '%d.%m.%Y') AS day FROM {{steps/calendar}}) AS c
    USING (day, hour_no, day_hours)
),
first_rows AS (
    SELECT file_id, right(folder, 1)::INT AS revision, string_split(cells[1], ' ')[1] AS zv_code,
           string_split(cells[1], ' ')[-1] = 'OUT' AS is_out, cells
    FROM grid WHERE row_no > 1 AND zv_code <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id, zv_code, is_out ORDER BY row_no) = 1
),
energies AS (
    SELECT file_id, zv_code, ts_utc, revision, is_out,
           coalesce(if(regexp_full_match(cells[col_no], '-?\d+(\.\d{1,3})?'),
                       trunc(try_cast(cells[col_no] AS DECIMAL(15,3))), 0), 0)::BIGINT AS kwh
    FROM first_rows JOIN stamps USING (file_id)
)
SELECT file_id, zv_code, ts_utc, revision, max(kwh) FILTER (NOT is_out) AS generation_kwh,
       max(kwh) FILTER (is_out) AS consumption_kwh, generation_kwh - consumption_kwh AS total_kwh
FROM energies
GROUP BY file_id, zv_code, ts_utc, revision
HAVING count(*) = 2
