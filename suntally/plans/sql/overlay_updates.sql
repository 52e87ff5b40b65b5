WITH winners AS (
    SELECT * FROM {{steps/update_values}} WHERE update_version > 0
    QUALIFY row_number() OVER (PARTITION BY site_id, local_date, ts_utc ORDER BY update_version DESC, energy DESC) = 1
)
SELECT site_id, ts_utc, local_date, update_version, coalesce(forecast_kwh, 0) AS forecast_kwh
FROM (SELECT DISTINCT site_id, local_date FROM forecast_updates) AS d
JOIN {{steps/calendar}} AS c USING (local_date)
LEFT JOIN winners USING (site_id, local_date, ts_utc)
