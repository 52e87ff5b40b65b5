-- Adds the two imbalance prices to market_prices.
SELECT *,
       (round_even((least(dam, imsp) * 95)::DOUBLE, 0)::BIGINT * 0.01)::DECIMAL(12,2) AS positive_price,
       (round_even((greatest(dam, imsp) * 105)::DOUBLE, 0)::BIGINT * 0.01)::DECIMAL(12,2) AS negative_price
FROM market_prices
