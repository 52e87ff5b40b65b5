WITH responses AS (
    SELECT file_id, file_name, if(json_valid(body), body, '{}')::JSON -> '$[*]' AS elements
    FROM landed_files WHERE folder = 'telemetry' AND regexp_full_match(file_name, '\d+_\d+_\d{8}\.json')
),
records AS (
    SELECT *, element ->> '$.time_metric' AS time_text, element ->> '$."Active power, kW"' AS power,
           json_type(element, '$."Active power, kW"') AS power_type
    FROM (
        SELECT file_id, file_name, unnest(elements) AS element, generate_subscripts(elements, 1) AS record_no
        FROM responses
    )
)
SELECT file_id, record_no::INT AS record_no, split_part(file_name, '_', 1)::BIGINT AS station_id,
       split_part(file_name, '_', 2)::BIGINT AS device_id,
       timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%S')) AS time_metric,
       if(power_type IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR regexp_full_match(power, '-?\d+(\.\d{1,3})?'),
          try_cast(power AS DOUBLE), NULL) AS active_power_kw
FROM records
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND time_metric IS NOT NULL
