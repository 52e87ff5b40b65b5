WITH lines AS (
    SELECT file_id, folder, replace(split_part(file_name, '_', 1), '-', '_') AS site, line[:10] AS day,
           row_number() OVER (PARTITION BY file_id, line[:10] ORDER BY line_no) AS hour_no,
           count(*) OVER (PARTITION BY file_id, line[:10]) AS day_hours,
           [
               if(regexp_full_match(field, '-?\d+(\.\d{1,3})?'), try_cast(field AS DECIMAL(15,3)), NULL)
               FOR field IN string_split(replace(replace(replace(line, chr(160), ''), chr(1042), ''), ',', '.'), ';')
           ] AS v
    FROM {{steps/body_lines}}
    WHERE starts_with(folder, 'metering_csv/') AND ends_with(file_name, '.csv') AND line_no > 1
)
SELECT file_id, ts_utc, site, month_start, v[2] AS generation_v1, v[3] AS generation_v2, v[4] AS generation_v3,
       v[5] AS consumption_v1, v[6] AS consumption_v2, v[7] AS consumption_v3
FROM lines JOIN (SELECT *, strftime(local_date, '%d.%m.%Y') AS day FROM {{steps/calendar}}) AS c
USING (day, hour_no, day_hours)
WHERE folder = strftime(month_start, 'metering_csv/%Y-%m') AND coalesce(v[2], v[3], v[4], v[5], v[6], v[7]) IS NOT NULL
