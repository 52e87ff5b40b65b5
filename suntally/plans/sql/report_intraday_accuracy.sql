WITH planned AS (SELECT * FROM {{steps/real_and_raw}} WHERE local_date IN (DATE '2024-04-03', DATE '2024-04-04')),
starts AS (SELECT site_id, min(ts_utc) AS first_ts FROM planned WHERE real_kwh IS NOT NULL GROUP BY site_id),
live AS (SELECT * FROM {{steps/live_today}} AS l JOIN starts USING (site_id) WHERE ts_utc >= first_ts),
hours AS (
    SELECT site_id, ts_utc, yield_kwh AS y, raw_kwh AS w, real_kwh AS r, timezone('Europe/Kyiv', ts_utc) AS local_ts
    FROM planned FULL JOIN live USING (site_id, ts_utc)
)
SELECT site, ts_utc, latitude, longitude, region, cluster_no, capacity_dc, grid_capacity,
       local_ts::DATE AS local_date, strftime(local_ts, '%H:%M') AS local_time,
       coalesce(y, 0) AS yield_kwh, coalesce(w, 0) AS raw_kwh, coalesce(r, 0) AS real_kwh,
       (if(w = 0 AND r <> 0, NULL, coalesce(round_even(100 * r / nullif(w, 0), 0), 0))::BIGINT * 0.01)::DECIMAL(18,2)
           AS factor,
       if(r = 0 AND y <> 0, NULL, coalesce(round_even(100 * y / nullif(r, 0), 0), 0))::BIGINT AS real_accuracy,
       if(w = 0 AND y <> 0, NULL, coalesce(round_even(100 * y / nullif(w, 0), 0), 0))::BIGINT AS raw_accuracy
FROM hours JOIN {{steps/site_attributes}} AS s USING (site_id)
