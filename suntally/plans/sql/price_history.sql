WITH market_prices AS {{steps/stored_prices}}
SELECT ts_utc, local_date, hour_no, dam, idm, imsp, positive_price, negative_price
FROM {{steps/imbalance_prices}} AS p JOIN {{steps/calendar}} AS c USING (ts_utc)
