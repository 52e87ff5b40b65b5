-- SQL cannot open a workbook, so this starts from buyer_hours, the buyer's forecast as already read.
WITH pairs AS (
    SELECT b.*, yield_kwh, real_kwh
    FROM buyer_hours AS b JOIN {{steps/yields}} AS y USING (site_id, ts_utc)
    LEFT JOIN {{steps/real}} AS r USING (site_id, ts_utc)
)
SELECT * REPLACE (yield_kwh::BIGINT AS yield_kwh) FROM (
    SELECT site_id, scenario, local_date, [[steps/accuracy_figures]],
           count(*) FILTER (real_kwh IS DISTINCT FROM h.forecast_kwh) AS differing_hours
    FROM {{steps/errors}} AS h
    GROUP BY site_id, scenario, local_date
)
