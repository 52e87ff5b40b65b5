"""Schemas and partitioning of the tables maintained by loads and streams.

A table named after an input holds only the rows that loads have added; the input itself is never copied. Large tables
that are updated in place are also bucketed by plant or device; see ``Warehouse.n_buckets``.
"""

from typing import NamedTuple

from suntally.sources.schemas import INPUT_SCHEMAS, READINGS


class TableLayout(NamedTuple):
    schema: str
    partition_by: tuple[str, ...]
    compact: bool = True


_DELIVERY_TYPE = "STRUCT<modified_utc: TIMESTAMP, file_id: BIGINT>"
_CSV_MONTH_TYPE = f"""STRUCT<
    delivery: {_DELIVERY_TYPE}, completed: BOOLEAN, timestamps_utc: ARRAY<TIMESTAMP>,
    {", ".join(f"{name}: ARRAY<BIGINT>" for name in READINGS)}>"""
_HUB_REVISION_TYPE = f"""STRUCT<
    delivery: {_DELIVERY_TYPE}, hours: ARRAY<STRUCT<ts_utc: TIMESTAMP, generation_kwh: BIGINT, consumption_kwh: BIGINT>>>"""
_PRICE_MAP_TYPE = "MAP<TIMESTAMP, DECIMAL(12,2)>"
_MART_SCHEMA = """
    site STRING, utc_date DATE, utc_hour INT, latitude DECIMAL(9,6), longitude DECIMAL(9,6), region STRING,
    cluster_no INT, capacity_dc INT, grid_capacity INT, ts_utc TIMESTAMP, datetime_tz STRING, yield_kwh BIGINT,
    forecast_kwh BIGINT, error_kwh BIGINT, error_positive BIGINT, error_negative BIGINT, error_abs BIGINT,
    error_type STRING, site_id BIGINT, local_date DATE"""
_HOURLY_TOTALS_SCHEMA = """
    station_id BIGINT, device_id BIGINT, ts_utc TIMESTAMP, n_samples BIGINT, sum_kw DOUBLE, mean_kw DOUBLE,
    last_received_utc TIMESTAMP, seconds ARRAY<SMALLINT>,
    subtotals ARRAY<STRUCT<period: TIMESTAMP, n_samples: BIGINT, sum_kw: DOUBLE>>,
    local_date DATE, hour_no INT, bucket INT"""
_RUNS_SCHEMA = "site_id BIGINT, data_type STRING, is_covered BOOLEAN, first_ts_utc TIMESTAMP, last_ts_utc TIMESTAMP"

BY_DAY = ("local_date",)
BY_MONTH = ("month_start",)
BY_LOAD = ("load_no",)
BY_BUCKET_AND_HOUR = ("bucket", "local_date", "hour_no")

LAYOUTS = {
    "price_months": TableLayout(
        """month_start DATE, completed BOOLEAN, timestamps_utc ARRAY<TIMESTAMP>,
        dam ARRAY<DECIMAL(12,2)>, idm ARRAY<DECIMAL(12,2)>, imsp ARRAY<DECIMAL(12,2)>, file_ids ARRAY<BIGINT>""",
        BY_MONTH,
    ),
    "price_deliveries": TableLayout(
        f"file_id BIGINT, modified_utc TIMESTAMP, month_start DATE, dam {_PRICE_MAP_TYPE}, idm {_PRICE_MAP_TYPE}, imsp {_PRICE_MAP_TYPE}",
        BY_MONTH,
    ),
    "metering_months": TableLayout(
        f"""site_id BIGINT, month_start DATE, csv {_CSV_MONTH_TYPE},
        hub_v1 {_HUB_REVISION_TYPE}, hub_v2 {_HUB_REVISION_TYPE}, hub_v3 {_HUB_REVISION_TYPE}""",
        BY_MONTH,
    ),
    "forecasts": TableLayout(
        f"{INPUT_SCHEMAS['forecasts']}, replaces BIGINT, month_start DATE, bucket INT",
        ("bucket", *BY_MONTH, "data_type"),
        compact=False,
    ),
    "tariffs": TableLayout(
        """number BIGINT, follows_id BIGINT, site_id BIGINT, valid_from DATE, valid_to DATE, tariff_kop DECIMAL(12,2),
        file_id BIGINT, load_no INT""",
        BY_LOAD,
    ),
    "meter_points": TableLayout(
        f"{INPUT_SCHEMAS['meter_points']}, load_no INT", BY_LOAD
    ),
    "telemetry": TableLayout(
        f"{INPUT_SCHEMAS['telemetry']}, file_id BIGINT, file_name STRING, polled_day INT",
        ("polled_day",),
        compact=False,
    ),
    "vendor_archive": TableLayout(
        """vintage_id BIGINT, site_id BIGINT, supplier STRING, file_name STRING, from_date DATE, issued_utc TIMESTAMP,
        status STRING, hours ARRAY<STRUCT<ts_utc: TIMESTAMP, value_kwh: DECIMAL(15,3)>>, issue_month DATE""",
        ("issue_month",),
        compact=False,
    ),
    "meter_facts": TableLayout(
        """date_id INT, serial_number STRING, channel INT, site_id BIGINT, metering_point_id BIGINT,
        availability_utc TIMESTAMP, daily_total DECIMAL(15,3), sub_hourly_values ARRAY<DECIMAL(15,3)>,
        file_id BIGINT""",
        ("date_id",),
    ),
    "corrections": TableLayout(
        """correction_id BIGINT, request_id BIGINT, site_id BIGINT, correction_type STRING, factor DOUBLE,
        level_kw BIGINT, correction_date DATE, from_utc TIMESTAMP, to_utc TIMESTAMP, is_valid BOOLEAN, load_no INT""",
        BY_LOAD,
    ),
    "mart": TableLayout(f"{_MART_SCHEMA}, bucket INT", ("bucket", *BY_DAY)),
    "live_mart": TableLayout(
        f"{_MART_SCHEMA}, hour_no INT, bucket INT", BY_BUCKET_AND_HOUR
    ),
    "live_operations": TableLayout(
        f"{_MART_SCHEMA}, kind STRING, n_landed BIGINT, hour_no INT, bucket INT",
        BY_BUCKET_AND_HOUR,
    ),
    "device_hours": TableLayout(_HOURLY_TOTALS_SCHEMA, BY_BUCKET_AND_HOUR),
    "power_meter_hours": TableLayout(_HOURLY_TOTALS_SCHEMA, BY_BUCKET_AND_HOUR),
    "operations_hours": TableLayout(_HOURLY_TOTALS_SCHEMA, BY_BUCKET_AND_HOUR),
    "forecast_runs": TableLayout(f"{_RUNS_SCHEMA}, bucket INT", ("bucket",)),
    "loaded_forecast_runs": TableLayout(
        f"{_RUNS_SCHEMA}, month_start DATE, bucket INT", ("bucket", *BY_MONTH)
    ),
    "summarised_files": TableLayout(
        "file_name STRING, file_size BIGINT, file_modification_time TIMESTAMP, input STRING",
        ("input",),
    ),
    "inbox_account": TableLayout(
        """file_id BIGINT, source STRING, file_name STRING, status STRING, n_rows BIGINT, n_kept BIGINT,
        folder STRING, modified_utc TIMESTAMP, utc_date DATE""",
        ("utc_date",),
    ),
    "current_forecasts": TableLayout(
        "site_id BIGINT, ts_utc TIMESTAMP, local_date DATE, update_version INT, forecast_kwh BIGINT",
        BY_DAY,
    ),
}
