SELECT file_id, folder, file_name, modified_utc, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
FROM (SELECT file_id, folder, file_name, modified_utc, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files)
