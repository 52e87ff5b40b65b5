SELECT * FROM (
    SELECT month_start, completed, unnest(timestamps_utc) AS ts_utc,
           unnest(dam) AS dam, unnest(idm) AS idm, unnest(imsp) AS imsp
    FROM price_months
)
WHERE ts_utc IS NOT NULL AND dam IS NOT NULL AND imsp IS NOT NULL
