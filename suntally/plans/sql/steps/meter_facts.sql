-- The fact table, with a null in place of the id of a placeholder.
WITH points AS (SELECT * FROM meter_points UNION ALL BY NAME SELECT * FROM {{steps/placeholder_points}})
SELECT strftime(file_date, '%Y%m%d')::INT AS date_id, r.serial_number, channel, site_id, point_id AS metering_point_id,
       availability_utc, daily_total, sub_hourly_values
FROM {{steps/winning_readings}} AS r
LEFT JOIN points AS p
ON p.serial_number = r.serial_number AND parameter_number = channel AND file_date BETWEEN valid_from AND valid_to
QUALIFY row_number() OVER (
    PARTITION BY file_date, r.serial_number, channel ORDER BY valid_from DESC, point_id DESC NULLS FIRST
) = 1
