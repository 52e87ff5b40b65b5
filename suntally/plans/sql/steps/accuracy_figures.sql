count(*) AS n_hours, sum(h.yield_kwh) AS yield_kwh, sum(h.forecast_kwh) AS forecast_kwh,
sum(abs(h.error_kwh)) AS abs_error_kwh,
100 * sum(abs(h.error_kwh))::DOUBLE / nullif(sum(h.forecast_kwh), 0) AS abs_error_pct,
max(h.yield_kwh) AS max_yield_kwh, max(abs(h.error_kwh)) AS max_error_kwh,
avg(abs(h.error_kwh)::DOUBLE) AS mae, median(abs(h.error_kwh)::DOUBLE) AS median_ae,
avg(pow(h.error_kwh, 2)) AS mse, sqrt(avg(pow(h.error_kwh, 2))) AS rmse,
CASE WHEN count(*) < 2 THEN NULL
     WHEN min(h.yield_kwh) < max(h.yield_kwh) THEN 1 - avg(pow(h.error_kwh, 2)) / var_pop(h.yield_kwh)
     WHEN bool_and(h.error_kwh = 0) THEN 1 ELSE 0 END AS r2,
count(*) FILTER (NOT h.charged) AS in_band_hours, 100 * count(*) FILTER (NOT h.charged) / count(*) AS in_band_pct,
sum(h.excess_kwh) AS excess_kwh, 100 * sum(h.excess_kwh)::DOUBLE / nullif(sum(h.forecast_kwh), 0) AS excess_pct,
sum(h.shortage_kwh) AS shortage_kwh, 100 * sum(h.shortage_kwh)::DOUBLE / nullif(sum(h.forecast_kwh), 0) AS shortage_pct
