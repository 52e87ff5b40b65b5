SELECT site_id, scenario, s.local_date, count(*)::INT AS n_hours, day_hours AS expected_hours,
       (day_hours - count(*))::INT AS missing_hours
FROM {{steps/settled_standard}} AS s JOIN {{steps/calendar}} AS c USING (ts_utc)
GROUP BY site_id, scenario, s.local_date, day_hours
HAVING count(*) <> 24
