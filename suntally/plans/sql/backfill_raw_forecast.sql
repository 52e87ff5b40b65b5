WITH restored AS (
    SELECT r.site_id, 'forecast_applied_raw' AS data_type, local_date, hour_no, ts_utc,
           trunc(value_kwh + if(value_kwh <= 0, coalesce(loads_kwh[month(local_date)], 0), 0)) AS kwh
    FROM (SELECT * FROM {{steps/replayed_values}} WHERE schedule = 'restored') AS r
    ASOF LEFT JOIN {{steps/base_loads}} AS b ON b.site_id = r.site_id AND r.local_date >= b.update_date
)
SELECT site_id, data_type, local_date, hour_no, coalesce(r.ts_utc, f.ts_utc) AS ts_utc,
       coalesce(r.kwh, f.value_kwh)::DECIMAL(15,3) AS value_kwh, if(f.ts_utc IS NULL, 'kWh', f.units) AS units,
       if(r.ts_utc IS NULL, f.updated_utc, TIMESTAMPTZ '2024-04-05 00:00:00+00') AS updated_utc
FROM forecasts AS f FULL JOIN restored AS r USING (site_id, data_type, local_date, hour_no)
