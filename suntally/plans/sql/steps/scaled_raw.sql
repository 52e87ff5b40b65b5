-- The raw forecast with its positive values scaled by 0.3 to 1.3.
SELECT site_id, tenths, ts_utc, if(raw_kwh > 0, round_even(raw_kwh * tenths / 10, 0)::BIGINT, raw_kwh) AS forecast_kwh
FROM (SELECT *, unnest(range(3, 14)) AS tenths FROM {{steps/raw}})
