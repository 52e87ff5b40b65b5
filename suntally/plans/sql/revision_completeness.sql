WITH counts AS (
    SELECT site_id, month_start, revision, count(*)::INT AS found FROM {{steps/stored_readings}} GROUP BY ALL
),
lengths AS (SELECT month_start, count(*)::INT AS expected_hours FROM {{steps/calendar}} GROUP BY ALL),
used AS (SELECT DISTINCT site_id, month_start, yield_version FROM {{steps/yields}})
SELECT site_id, month_start, revision, coalesce(found, 0) AS n_hours, expected_hours,
       expected_hours - n_hours AS missing_hours, yield_version IS NOT DISTINCT FROM 'v' || revision AS is_settled
FROM (SELECT site_id, month_start, unnest([1, 2, 3]) AS revision FROM metering_months) AS m
JOIN lengths USING (month_start)
LEFT JOIN counts USING (site_id, month_start, revision)
LEFT JOIN used USING (site_id, month_start)
