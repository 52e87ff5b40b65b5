-- The hours that the price files leave in the store, with the two files that each comes from.
WITH market AS (
    SELECT file_id, month_start, ts_utc,
           max(price) FILTER (market = 'dam') AS dam, max(price) FILTER (market = 'idm') AS idm
    FROM {{ingest_market_prices}} GROUP BY ALL
),
imbalance AS {{ingest_imbalance_prices}},
arrivals AS (
    SELECT month_start, row_number() OVER so_far AS step,
           last_value(if(is_market, file_id, NULL) IGNORE NULLS) OVER so_far AS market_file,
           last_value(if(is_market, NULL, file_id) IGNORE NULLS) OVER so_far AS imbalance_file
    FROM (
        SELECT file_id, month_start, true AS is_market FROM market
        UNION SELECT file_id, month_start, false FROM imbalance
    ) AS f JOIN landed_files USING (file_id)
    WHERE month_start NOT IN (SELECT month_start FROM price_months WHERE completed)
    WINDOW so_far AS (PARTITION BY month_start ORDER BY modified_utc, file_id)
),
versions AS (
    SELECT a.month_start, step, market_file, imbalance_file, m.ts_utc, dam, idm, imsp,
           bool_or(timezone('Europe/Kyiv', m.ts_utc)::DATE = last_day(a.month_start))
               OVER (PARTITION BY a.month_start, step) AS completed
    FROM arrivals AS a JOIN market AS m ON m.file_id = market_file
    JOIN imbalance AS i ON i.file_id = imbalance_file AND i.ts_utc = m.ts_utc
    WHERE dam IS NOT NULL AND idm IS NOT NULL
)
SELECT month_start, completed, ts_utc, dam, idm, imsp, market_file, imbalance_file FROM versions
WINDOW whole_month AS (PARTITION BY month_start)
QUALIFY step = coalesce(min(if(completed, step, NULL)) OVER whole_month, max(step) OVER whole_month)
