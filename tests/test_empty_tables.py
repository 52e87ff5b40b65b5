"""Jobs that write or evaluate data eagerly must handle a new installation, where every table is empty."""

from functools import partial

from suntally.catalog import JOBS
from suntally.session import concurrently
from tests import builders as make

EAGER_JOBS = """
    settle_daily backfill_raw_forecast month_end_close load_tariffs register_meter_points record_corrections mart_today
    export_schedule export_vendor_actuals resolve_portfolios pivot_time_by_site stream_revisions stream_mart_refresh
    produce_forecast load_forecast load_telemetry load_vendor_archive meter_hourly_energy inverter_outages
    drain_inbox stream_live_operations stream_forecast_coverage stream_device_hourly ingest_csv_cells validity_timeline
    """.split()


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = make.write_tables(tmp_path)

    def count_output_rows(job: str) -> tuple[str, int]:
        return job, JOBS[job](spark, data_dir).count()

    row_counts = dict(
        concurrently(spark, *(partial(count_output_rows, job) for job in EAGER_JOBS))
    )
    assert row_counts == dict.fromkeys(EAGER_JOBS, 0)
