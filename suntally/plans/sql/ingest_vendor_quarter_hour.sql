WITH latest AS (
    SELECT file_id, site_id, split_part(folder, '/', 3) AS horizon,
           try_cast(split_part(folder, '/', 2) || '-01' AS DATE) AS month_start
    FROM landed_files JOIN sites ON site = split_part(file_name[11:], ' ', 1)
    WHERE regexp_full_match(folder, 'quarter_hour/\d{4}-\d\d/[^/]+')
    QUALIFY row_number() OVER (PARTITION BY site_id, folder ORDER BY modified_utc DESC, file_id DESC) = 1
),
quarters AS (
    SELECT file_id, try_strptime(split_part(line, ',', 1), '%Y-%m-%d %H:%M') AS start,
           try_cast(split_part(line, ',', 3) AS DECIMAL(15,3)) AS kw
    FROM {{steps/body_lines}} AS l SEMI JOIN latest USING (file_id)
    WHERE line_no > 1 AND regexp_full_match(line, '\d{4}-\d\d-\d\d \d\d:\d\d,[^,]*,-?\d+(\.\d{1,3})?(,.*)?')
),
sums AS (
    SELECT file_id, ts_utc, sum(kw) * 0.25 AS kwh
    FROM quarters JOIN {{steps/clock_hours}} AS c ON local_date = start::DATE AND clock_hour = hour(start)
    GROUP BY ALL
)
SELECT site_id, horizon, ts_utc, coalesce(kwh, 0)::DECIMAL(18,5) AS forecast_kwh
FROM latest JOIN {{steps/calendar}} AS c USING (month_start) LEFT JOIN sums USING (file_id, ts_utc)
