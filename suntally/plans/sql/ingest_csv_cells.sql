WITH texts AS (
    SELECT file_id, if(starts_with(folder, 'quarter_hour/'), ',', ';') AS mark,
           regexp_replace(body, '^\x{FEFF}', '') || mark AS text
    FROM landed_files WHERE lower(file_name) LIKE '%.csv' AND body IS NOT NULL
),
cut AS (
    SELECT file_id, text,
           regexp_extract_all(text, replace('(?:"(?:[^"]|"")*"||[^";\n][^;\n]*?)(?:;|\r?\n)', ';', mark)) AS tokens
    FROM texts
),
tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM cut WHERE array_to_string(tokens, '') = text
),
cells AS (
    SELECT file_id, place, ends_with(token, chr(10))::INT AS ends_row,
           left(token, if(ends_with(token, chr(13) || chr(10)), -2, -1)) AS raw,
           (1 + sum(ends_row) OVER (PARTITION BY file_id ORDER BY place) - ends_row)::INT AS row_no
    FROM tokens
)
SELECT file_id, row_no, row_number() OVER (PARTITION BY file_id, row_no ORDER BY place)::INT AS col_no,
       if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS text_value,
       if(regexp_full_match(text_value, '-?[0-9]+(\.[0-9]+)?'), try_cast(text_value AS DOUBLE), NULL) AS number_value
FROM cells QUALIFY text_value <> ''
