yield_kwh::BIGINT AS yield_kwh, forecast_kwh::BIGINT AS forecast_kwh, abs_error_kwh::BIGINT AS abs_error_kwh,
excess_kwh::BIGINT AS excess_kwh, shortage_kwh::BIGINT AS shortage_kwh
