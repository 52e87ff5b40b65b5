SELECT file_id, folder, file_name, modified_utc, sheet_no, tab.sheet AS sheet,
       unnest(tab.grid) AS cells, generate_subscripts(tab.grid, 1)::INT AS row_no
FROM (
    SELECT file_id, folder, file_name, modified_utc, unnest(sheets) AS tab, generate_subscripts(sheets, 1) AS sheet_no
    FROM landed_files
)
