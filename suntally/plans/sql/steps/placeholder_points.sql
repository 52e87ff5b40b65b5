-- What registering adds, without the new ids, which may be handed out in any order.
SELECT r.serial_number, channel AS parameter_number, 'noname' AS point_name, 100000::BIGINT AS site_id,
       ['A+', 'A-', 'R+', 'R-'][channel] AS parameter_name, '62Z0000000000000' AS z_code,
       min(file_date) AS valid_from, DATE '9999-12-31' AS valid_to,
       false AS is_active, false AS is_border, false AS is_inverter, 1::DOUBLE AS weight_factor
FROM {{ingest_meter_files}} AS r
ANTI JOIN meter_points AS p
ON p.serial_number = r.serial_number AND p.parameter_number = channel AND file_date BETWEEN p.valid_from AND p.valid_to
GROUP BY r.serial_number, channel
