WITH readings AS (
    SELECT file_id, line_no, try_strptime(file_name[6:9] || '20' || file_name[10:11], '%d%m%Y')::DATE AS file_date,
           split_part(line, ':', 1)[2:-2] AS code, string_split(line, ':')[2:52] AS figures
    FROM {{steps/body_lines}}
    WHERE folder = 'meter' AND regexp_full_match(file_name, '.{5}\d{6}.*\.txt') AND file_date IS NOT NULL
      AND regexp_full_match(line, '\(\d+\):(-?0*\d{1,12}(\.\d{1,3})?:){51}')
)
SELECT * FROM (
    SELECT file_id, line_no, file_date, if(len(code) = 8, code, code[:-2]) AS serial_number,
           if(len(code) = 8, (row_number() OVER (PARTITION BY file_id, code ORDER BY line_no) - 1) % 4 + 1,
              right(code, 1)::INT)::INT AS channel,
           figures[1]::DECIMAL(15,3) AS daily_total, figures[2:]::DECIMAL(15,3)[] AS sub_hourly_values
    FROM readings
)
WHERE channel BETWEEN 1 AND 4
