WITH live AS (SELECT * FROM {{site_live_yield}} WHERE kind = 'inverter') SELECT * FROM {{steps/stitched_mart}}
