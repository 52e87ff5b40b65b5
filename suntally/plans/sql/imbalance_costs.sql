SELECT site_id, ts_utc, yield_kwh, forecast_kwh, error_kwh, excess_kwh, shortage_kwh, charged,
       revenue_uah::DOUBLE AS revenue_uah, cost_excess_uah::DOUBLE AS cost_excess_uah,
       cost_shortage_uah::DOUBLE AS cost_shortage_uah, cost_net_uah::DOUBLE AS cost_net_uah,
       star_positive_uah::DOUBLE AS star_positive_uah, star_negative_uah::DOUBLE AS star_negative_uah,
       star_uah::DOUBLE AS star_uah
FROM {{steps/settled_real}}
