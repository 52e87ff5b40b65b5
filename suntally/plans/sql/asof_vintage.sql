WITH schedules(schedule, minutes) AS (
    VALUES ('2dah', [-2 * 1440 + 14 * 60 + 15]), ('1dah', [-1440 + 14 * 60 + 15]), ('last', [22 * 60]),
           ('basic', [-120] || range(40, 19 * 60, 360)),
           ('pro', [-105] || range(4 * 60 + 10, 20 * 60, 60)),
           ('restored', [-105] || range(3 * 60 + 10, 15 * 60, 60))
),
plan AS (
    SELECT list({schedule: schedule, minute: minute, is_first: minute = minutes[1]}) AS steps
    FROM (SELECT *, unnest(minutes) AS minute FROM schedules)
),
day_cutoffs AS (
    SELECT local_date, step.schedule, step.is_first,
           timezone('UTC', local_date::TIMESTAMP + to_minutes(step.minute)) AS cutoff_utc
    FROM (SELECT local_date, unnest((SELECT steps FROM plan)) AS step FROM (SELECT DISTINCT local_date FROM forecasts))
),
reaches AS (
    SELECT local_date, schedule, cutoff_utc, min(ts_utc) AS first_ts_utc
    FROM day_cutoffs JOIN {{steps/calendar}} AS c USING (local_date)
    WHERE is_first OR epoch(ts_utc) > epoch(cutoff_utc) + 3 * 3600
    GROUP BY ALL
),
probes AS (
    SELECT *, timezone('UTC', first_ts_utc)::DATE AS first_date
    FROM (SELECT DISTINCT site_id, local_date FROM forecasts) AS d JOIN reaches USING (local_date)
)
SELECT p.site_id, local_date, schedule, cutoff_utc, first_ts_utc,
       max({issued: issued_utc, id: vintage_id}).id AS vintage_id
FROM probes AS p
LEFT JOIN vintages AS v ON v.site_id = p.site_id AND issued_utc < cutoff_utc AND from_date <= first_date
GROUP BY p.site_id, local_date, schedule, cutoff_utc, first_ts_utc
