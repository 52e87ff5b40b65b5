SELECT ts_utc, strftime(timezone('Europe/Kyiv', ts_utc), '%Y-%m-%d %H:%M') AS local_label, dam, imsp,
       (dam - positive_price)::DECIMAL(12,2) AS excess_spread, (negative_price - dam)::DECIMAL(12,2) AS shortage_spread
FROM {{price_history}}
WHERE hour(timezone('Europe/Kyiv', ts_utc)) BETWEEN 8 AND 18
