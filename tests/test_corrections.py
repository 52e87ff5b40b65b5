"""Tests for expanding operator correction requests into daily windows."""

from datetime import date

from pyspark.sql import functions as F

from suntally.operators.corrections import DAYS_PER_CHUNK, expand_corrections
from tests import builders as make
from tests.comparing import values

FIRST_DAY = date(2024, 1, 1)


def make_request_windows(spark, *durations: int):
    """Build and expand one request per duration in days, using the duration as the request ID."""
    requests = [
        make.request(
            n, "Alder", f"{FIRST_DAY} 10:00", f"{make.days(FIRST_DAY, n)[-1]} 12:00"
        )
        for n in durations
    ]
    sites_df = make.table(spark, "sites", [make.site(1, "Alder")])
    return expand_corrections(
        make.table(spark, "correction_requests", requests), sites_df
    ).rows


def test_each_day_appears_once_across_chunk_boundaries(spark):
    durations = [
        1,
        DAYS_PER_CHUNK - 1,
        DAYS_PER_CHUNK,
        DAYS_PER_CHUNK + 1,
        2 * DAYS_PER_CHUNK,
        400,
    ]
    expected = [(n, day) for n in durations for day in make.days(FIRST_DAY, n)]
    assert (
        values(make_request_windows(spark, *durations), "request_id", "local_date")
        == expected
    )


def test_century_long_request_is_distributed_across_partitions(spark):
    partition_sizes = values(
        make_request_windows(spark, 36_500).groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 36_500
    assert max(partition_sizes) < 36_500 / 4
