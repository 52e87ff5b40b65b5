SELECT file_id, row_no, site_id, make_date(file_name[16:19]::INT, 3 * file_name[14]::INT - 2, 1) AS valid_from,
       (valid_from + INTERVAL 3 MONTH)::DATE - 1 AS valid_to, try_cast(cells[2] AS DECIMAL(12,2)) AS tariff_kop
FROM {{steps/sheet_rows}} AS r JOIN sites ON site = cells[1]
WHERE folder = 'tariffs' AND regexp_full_match(file_name, 'green_tariff_[1-4]_\d{4}\.xlsx') AND sheet = 'Sheet1'
  AND row_no > 1 AND regexp_full_match(cells[2], '-?\d+(\.\d{1,2})?') AND tariff_kop IS NOT NULL
