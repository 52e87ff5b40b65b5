WITH summed AS (
    SELECT *, sum(daily_total) OVER (PARTITION BY file_id, serial_number, channel) AS total FROM {{ingest_meter_files}}
),
per_file AS (
    SELECT * FROM summed
    QUALIFY row_number() OVER (
        PARTITION BY file_id, serial_number, channel ORDER BY if(total = 0, 0, daily_total) DESC, line_no
    ) = 1
)
SELECT per_file.*, modified_utc AS availability_utc FROM per_file JOIN landed_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY file_date, serial_number, channel ORDER BY modified_utc DESC, file_id DESC) = 1
