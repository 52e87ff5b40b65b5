-- Settles pairs at prices, in exact decimals.
SELECT *, cost_excess_uah + cost_shortage_uah AS cost_net_uah, star_positive_uah + star_negative_uah AS star_uah
FROM (
    SELECT e.*, dam, imsp, positive_price, negative_price,
           if(charged, excess_kwh * (dam - positive_price) * 0.001, 0) AS cost_excess_uah,
           if(charged, shortage_kwh * (dam - negative_price) * 0.001, 0) AS cost_shortage_uah,
           if(charged AND error_kwh > 0 AND imsp < dam, error_kwh * (dam - imsp) * 0.001, 0) AS star_positive_uah,
           if(charged AND error_kwh < 0 AND imsp > dam, error_kwh * (dam - imsp) * 0.001, 0) AS star_negative_uah
    FROM {{steps/errors}} AS e JOIN prices USING (ts_utc)
)
