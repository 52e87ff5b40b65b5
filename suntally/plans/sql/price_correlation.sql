SELECT period, count(*) AS n_hours,
       CASE WHEN min(dam) < max(dam) AND min(imsp) < max(imsp) THEN corr(imsp, dam) END AS correlation,
       CASE WHEN min(dam) < max(dam) THEN regr_slope(imsp, dam) END AS slope,
       CASE WHEN min(dam) < max(dam) THEN regr_intercept(imsp, dam) END AS intercept
FROM (SELECT unnest([strftime(month_start, '%Y-%m'), 'all']) AS period, dam, imsp FROM {{steps/stored_prices}})
GROUP BY period
