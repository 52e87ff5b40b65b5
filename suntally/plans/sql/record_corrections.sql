WITH days AS (
    SELECT r.*, site_id, unnest(generate_series(start_local::DATE, end_local::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM correction_requests AS r JOIN sites USING (site)
    WHERE start_local <= end_local
),
clock_windows AS (
    SELECT *,
           day + if(repeat_daily OR day = start_local::DATE, start_local::TIME, TIME '06:00') AS opens,
           day + if(repeat_daily OR day = end_local::DATE, end_local::TIME, TIME '18:00') AS closes
    FROM days
),
-- A repeated clock time comes out as its later instant, so step back an hour where the clock then showed the same.
windows AS (
    SELECT *, [
        if(timezone('Europe/Kyiv', timezone('Europe/Kyiv', t) - INTERVAL 1 HOUR) = t,
           timezone('Europe/Kyiv', t) - INTERVAL 1 HOUR, timezone('Europe/Kyiv', t))
        FOR t IN [opens, closes]
    ] AS bounds
    FROM clock_windows
)
SELECT row_number() OVER (ORDER BY request_id, day) AS correction_id, request_id, site_id, correction_type, factor,
       level_kw, timezone('UTC', bounds[1])::DATE AS correction_date,
       bounds[1] AS from_utc, bounds[2] AS to_utc, is_valid
FROM windows
