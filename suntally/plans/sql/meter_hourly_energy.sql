WITH slots AS (
    SELECT f.site_id, ts_utc, channel,
           (sub_hourly_values[2 * hour_no - 1] + sub_hourly_values[2 * hour_no])::DECIMAL(20,3)
               * if(isfinite(weight_factor), weight_factor, 1)::DECIMAL(18,6) AS kwh
    FROM {{steps/meter_facts}} AS f JOIN meter_points ON point_id = metering_point_id
    JOIN {{steps/calendar}} AS c ON strftime(local_date, '%Y%m%d')::INT = date_id
    WHERE is_border AND channel IN (1, 2)
),
hours AS (
    SELECT site_id, ts_utc, count(*) AS n_channels, sum(if(channel = 2, kwh, 0))::DECIMAL(28,9) AS generation_kwh,
           sum(if(channel = 1, kwh, 0))::DECIMAL(28,9) AS consumption_kwh
    FROM slots GROUP BY ALL
)
SELECT hours.*, (generation_kwh - consumption_kwh)::DECIMAL(28,9) AS net_kwh, yield_kwh AS metered_kwh,
       (net_kwh - yield_kwh)::DECIMAL(28,9) AS gap_kwh
FROM hours LEFT JOIN (SELECT site_id, ts_utc, yield_kwh FROM {{steps/yields}}) AS y USING (site_id, ts_utc)
