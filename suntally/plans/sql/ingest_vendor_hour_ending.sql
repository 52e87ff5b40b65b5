SELECT vintage_id, timezone('UTC', if(on_grid, written, written - INTERVAL 150 MINUTE)) AS ts_utc,
       site_id, issued_utc, value_kwh
FROM {{steps/vendor_lines}}
