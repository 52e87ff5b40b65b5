WITH live AS (SELECT * FROM {{site_live_yield}} WHERE kind = 'power_meter') SELECT * FROM {{steps/stitched_mart}}
