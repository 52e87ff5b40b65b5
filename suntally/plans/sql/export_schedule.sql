WITH plant_lines AS (
    SELECT legal_entity, local_date, site_id, side,
           '(' || w_code || '_' || side || '):' || sum(kwh) || ':'
               || string_agg(kwh, ':' ORDER BY ts_utc) || ':' AS text
    FROM (
        SELECT *, unnest([1, 2]) AS side, unnest([greatest(-real_kwh, 0), greatest(real_kwh, 0)]) AS kwh
        FROM {{steps/real}}
    ) AS h JOIN sites USING (site_id)
    WHERE legal_entity IS NOT NULL AND w_code IS NOT NULL
    GROUP BY legal_entity, local_date, site_id, side, w_code
),
documents AS (SELECT DISTINCT legal_entity, local_date FROM plant_lines)
SELECT legal_entity, local_date,
       (row_number() OVER (PARTITION BY legal_entity, local_date ORDER BY part, site_id, side))::INT AS line_no,
       text AS line_text
FROM (
    SELECT *, 2 AS part FROM plant_lines
    UNION ALL SELECT *, 0, 0, '((//30817:' || strftime(local_date, '%m%d:') || legal_entity || ':++', 1 FROM documents
    UNION ALL SELECT *, 0, 0, '==))', 3 FROM documents
)
