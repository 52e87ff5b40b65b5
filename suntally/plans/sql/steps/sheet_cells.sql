SELECT * EXCLUDE (cells), unnest(cells) AS cell, generate_subscripts(cells, 1)::INT AS col_no FROM {{steps/sheet_rows}}
