SELECT *, false AS is_new FROM tariffs
UNION ALL
SELECT (SELECT coalesce(max(tariff_id), 0) FROM tariffs)
           + row_number() OVER (ORDER BY modified_utc, file_id, site_id, row_no),
       site_id, valid_from, valid_to, tariff_kop, true
FROM {{ingest_tariffs}} AS t JOIN landed_files USING (file_id)
