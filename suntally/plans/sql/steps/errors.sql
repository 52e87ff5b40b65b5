-- Adds the error and the tolerance band to pairs.
SELECT *, yield_kwh - forecast_kwh AS error_kwh,
       greatest(yield_kwh - forecast_kwh, 0) AS excess_kwh, least(yield_kwh - forecast_kwh, 0) AS shortage_kwh,
       100 * abs(yield_kwh - forecast_kwh) > 5 * abs(forecast_kwh) AS charged,
       timezone('Europe/Kyiv', ts_utc)::DATE AS local_date
FROM pairs
