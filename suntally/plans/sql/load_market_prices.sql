WITH written AS (SELECT * EXCLUDE (market_file, imbalance_file) FROM {{steps/written_prices}}),
market_prices AS (
    SELECT * FROM written UNION ALL SELECT * FROM {{steps/stored_prices}} AS s ANTI JOIN written USING (month_start)
)
SELECT ts_utc, month_start, dam, idm, imsp, positive_price, negative_price, completed FROM {{steps/imbalance_prices}}
