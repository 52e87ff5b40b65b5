SELECT m.site_id, month_start, coalesce(loads_kwh[month(month_start)], 0)::DECIMAL(15,3) AS base_load_kwh
FROM (
    SELECT DISTINCT site_id, date_trunc('month', local_date)::DATE AS month_start
    FROM forecasts JOIN sites USING (site_id)
) AS m
ASOF LEFT JOIN {{steps/base_loads}} AS b ON b.site_id = m.site_id AND month_start >= update_date
