SELECT file_id, if(sheet = 'Ціна_РДН', 'dam', 'idm') AS market, ts_utc, month_start,
       try_cast(cell AS DECIMAL(12,2)) AS price
FROM {{steps/sheet_cells}} AS s JOIN {{steps/calendar}} AS c
ON right(file_name, 12) = strftime(month_start, '%m.%Y.xlsx') AND row_no - 3 = day(local_date) AND col_no - 1 = hour_no
WHERE folder = 'market_prices' AND sheet IN ('Ціна_РДН', 'Ціна_ВДР')
  AND regexp_full_match(cell, '-?\d+(\.\d{1,2})?') AND price IS NOT NULL
