SELECT series, source_id, ts_utc, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM (
    SELECT market AS series, 0::BIGINT AS source_id, ts_utc, price::DOUBLE AS value FROM {{ingest_market_prices}}
    UNION ALL SELECT 'imsp', 0, ts_utc, imsp FROM {{ingest_imbalance_prices}}
    UNION ALL SELECT 'telemetry', device_id, time_metric, active_power_kw FROM telemetry WHERE time_metric IS NOT NULL
    UNION ALL SELECT 'legacy_forecast', site_id, ts_utc, forecast_kwh FROM {{legacy_forecast}}
)
GROUP BY ALL
HAVING count(*) > 1
