-- The winning line of each time in each supplier file, and whether the file is stamped mid-hour.
WITH lines AS (
    SELECT vintage_id, site_id, issued_utc, line_no, string_split(line, ';') AS fields
    FROM (
        SELECT vintage_id, site_id, issued_utc, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS all_lines FROM vintages)
    )
    WHERE trim(line) <> '' AND NOT starts_with(line, '#')
),
headers AS (SELECT vintage_id, arg_min(fields, line_no) AS names FROM lines GROUP BY vintage_id),
texts AS (
    SELECT vintage_id, site_id, issued_utc, line_no, fields[list_position(names, 'PVOUT')] AS value,
           fields[list_position(names, 'Date')] || ' ' || fields[list_position(names, 'Time')] AS time_text
    FROM lines JOIN headers USING (vintage_id)
    WHERE list_has_all(names, ['Date', 'Time', 'PVOUT'])
),
accepted AS (
    SELECT *, try_strptime(time_text, '%d.%m.%Y %H:%M') AS written
    FROM texts WHERE regexp_full_match(time_text, '\d\d\.\d\d\.\d{4} \d\d:\d\d') AND written IS NOT NULL
)
SELECT vintage_id, site_id, issued_utc, written,
       minute(arg_min(written, line_no) OVER (PARTITION BY vintage_id)) = 30 AS on_grid,
       if(regexp_full_match(value, '-?\d+(\.\d{1,3})?'), try_cast(value AS DECIMAL(15,3)), NULL) AS value_kwh
FROM accepted
QUALIFY line_no = max(line_no) OVER (PARTITION BY vintage_id, written)
