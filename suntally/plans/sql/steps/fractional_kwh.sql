yield_kwh::BIGINT AS yield_kwh, forecast_kwh::DOUBLE AS forecast_kwh, abs_error_kwh::DOUBLE AS abs_error_kwh,
max_error_kwh::DOUBLE AS max_error_kwh, excess_kwh::DOUBLE AS excess_kwh, shortage_kwh::DOUBLE AS shortage_kwh,
max_forecast_kwh::DOUBLE AS max_forecast_kwh
