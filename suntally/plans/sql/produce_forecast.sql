WITH raw AS (
    SELECT site_id, ts_utc, trunc(value_kwh)::BIGINT AS raw_kwh
    FROM {{backfill_raw_forecast}} WHERE data_type = 'forecast_applied_raw' AND value_kwh IS NOT NULL
),
usable AS (
    SELECT * FROM {{record_corrections}}
    WHERE is_valid
      AND (correction_type = 'factor' AND isfinite(factor) OR correction_type = 'cut' AND level_kw IS NOT NULL)
),
corrected AS (
    SELECT raw.*, correction_id,
           CASE correction_type
               WHEN 'cut' THEN least(raw_kwh, level_kw)
               WHEN 'factor' THEN round_even(raw_kwh * round(factor * 1e6)::BIGINT / 1e6, 0)::BIGINT
               ELSE raw_kwh
           END AS forecast_kwh
    FROM raw LEFT JOIN usable ON usable.site_id = raw.site_id AND ts_utc >= from_utc AND ts_utc < to_utc
    QUALIFY row_number() OVER (PARTITION BY raw.site_id, ts_utc ORDER BY correction_id DESC) = 1
)
SELECT c.*, forecast_kwh - trunc(value_kwh)::BIGINT AS change_kwh
FROM corrected AS c
LEFT JOIN (SELECT * FROM forecasts WHERE data_type = 'forecast_applied_corrected') AS f USING (site_id, ts_utc)
