SELECT site_id, schedule, ts_utc, round_even(forecast_kwh::DOUBLE, 0)::BIGINT AS forecast_kwh FROM {{replay_forecast}}
