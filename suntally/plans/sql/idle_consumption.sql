SELECT site, count(*) AS n_hours, avg(yield_kwh) AS mean_yield_kwh, avg(forecast_kwh) AS mean_forecast_kwh
FROM {{mart_metered}} WHERE yield_kwh <= 0 AND forecast_kwh < 0
GROUP BY site
