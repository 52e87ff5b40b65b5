SELECT r.site_id, schedule, ts_utc, local_date, cutoff_utc, vintage_id,
       (value_kwh + if(value_kwh <= 0, coalesce(loads_kwh[month(local_date)], 0), 0))::DECIMAL(15,3) AS forecast_kwh
FROM {{steps/replayed_values}} AS r
ASOF LEFT JOIN {{steps/base_loads}} AS b ON b.site_id = r.site_id AND r.month_start >= b.update_date
