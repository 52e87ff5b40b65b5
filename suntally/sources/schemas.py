"""Input table schemas. Every read uses an explicit schema instead of schema inference."""

REVISIONS = (1, 2, 3)
DIRECTIONS = ("generation", "consumption")
READINGS = [
    f"{direction}_v{revision}" for direction in DIRECTIONS for revision in REVISIONS
]

# Sort key that orders delivered files from oldest to latest.
DELIVERY_ORDER = ["modified_utc", "file_id"]

INPUT_SCHEMAS = {
    "sites": """
        site_id BIGINT, site STRING, legal_entity BIGINT, coordinates STRING, region STRING, cluster_no INT,
        capacity_dc INT, grid_capacity INT, dim_grid_capacity INT, w_code STRING, zv_code STRING,
        base_loads ARRAY<STRUCT<update_date: DATE, loads_kwh: ARRAY<DECIMAL(15,3)>>>""",
    "tariffs": "tariff_id BIGINT, site_id BIGINT, valid_from DATE, valid_to DATE, tariff_kop DECIMAL(12,2)",
    "price_months": """
        month_start DATE, completed BOOLEAN, timestamps_utc ARRAY<TIMESTAMP>,
        dam ARRAY<DECIMAL(12,2)>, idm ARRAY<DECIMAL(12,2)>, imsp ARRAY<DECIMAL(12,2)>, uah_per_eur DECIMAL(12,4)""",
    "metering_months": """
        site_id BIGINT, month_start DATE, completed BOOLEAN, timestamps_utc ARRAY<TIMESTAMP>,
        generation_v1 ARRAY<BIGINT>, consumption_v1 ARRAY<BIGINT>,
        generation_v2 ARRAY<BIGINT>, consumption_v2 ARRAY<BIGINT>,
        generation_v3 ARRAY<BIGINT>, consumption_v3 ARRAY<BIGINT>""",
    "forecasts": """
        site_id BIGINT, data_type STRING, local_date DATE, hour_no INT, ts_utc TIMESTAMP,
        value_kwh DECIMAL(15,3), units STRING, updated_utc TIMESTAMP""",
    "forecast_updates": """
        site_id BIGINT, local_date DATE, update_version INT,
        timestamps_utc ARRAY<TIMESTAMP>, energy_mwh ARRAY<DECIMAL(15,6)>""",
    "vintages": """
        vintage_id BIGINT, site_id BIGINT, supplier STRING, file_name STRING, from_date DATE, issued_utc TIMESTAMP,
        body STRING""",
    "devices": "device_id BIGINT, station_id BIGINT, w_code STRING, device_name STRING",
    "telemetry": """
        station_id BIGINT, device_id BIGINT, time_metric TIMESTAMP, active_power_kw DOUBLE, received_utc TIMESTAMP""",
    "meter_points": """
        point_id BIGINT, parameter_number INT, serial_number STRING, point_name STRING, site_id BIGINT,
        parameter_name STRING, z_code STRING, valid_from DATE, valid_to DATE,
        is_active BOOLEAN, is_border BOOLEAN, is_inverter BOOLEAN, weight_factor DOUBLE""",
    "correction_requests": """
        request_id BIGINT, site STRING, start_local TIMESTAMP_NTZ, end_local TIMESTAMP_NTZ, correction_type STRING,
        factor DOUBLE, level_kw BIGINT, repeat_daily BOOLEAN, is_valid BOOLEAN""",
    "landed_files": """
        file_id BIGINT, folder STRING, file_name STRING, modified_utc TIMESTAMP, body STRING,
        sheets ARRAY<STRUCT<sheet: STRING, grid: ARRAY<ARRAY<STRING>>>>, xlsx BINARY""",
}
