"""Check that the cost of reading or rerunning a forecast load scales with the load size, not the table size."""

import pytest
from pyspark.sql import functions as F

from suntally.operators.bloom import flag_possible_matches
from suntally.plans import loads
from suntally.plans.run import Run
from tests.builders import REAL
from tests.comparing import (
    assert_same_rows,
    list_data_files,
    count_shuffled_rows,
    values,
)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled, so the executed plan is a single tree with readable metrics."""
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    return non_aqe_session


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark,
):
    probe_df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 32)

    def get_match_rates(address_bits: int) -> dict[bool, float]:
        flagged_df = flag_possible_matches(
            probe_df, keys_df, ["id"], "maybe", address_bits
        )
        return dict(
            flagged_df.groupBy(F.col("id") % 32 == 0)
            .agg(F.avg(F.col("maybe").cast("int")))
            .collect()
        )

    assert get_match_rates(20) == {True: 1, False: pytest.approx(0, abs=1e-4)}
    assert get_match_rates(10) == {True: 1, False: pytest.approx(0.02, abs=0.01)}
    assert get_match_rates(1) == {True: 1, False: 1}


def test_read_after_single_row_load_shuffles_only_affected_day(
    session, fleet, tmp_path
):
    base_df = Run(session, fleet).forecast("real")
    site_id, ts_utc = (
        base_df.orderBy("site_id", "ts_utc")
        .select("site_id", F.unix_seconds("ts_utc"))
        .first()
    )
    is_loaded = (F.col("site_id") == site_id) & (F.unix_seconds("ts_utc") == ts_utc)
    loads.load_forecast(
        session,
        fleet,
        tmp_path,
        hours=base_df.where(is_loaded).withColumn("forecast_kwh", F.lit(777)),
    )

    merged_df = Run(session, fleet, tmp_path).forecast("real")
    assert 2 <= count_shuffled_rows(merged_df) <= 30 and base_df.count() > 10_000
    assert_same_rows(
        merged_df,
        base_df.withColumn(
            "real_kwh", F.when(is_loaded, 777).otherwise(F.col("real_kwh"))
        ),
    )
    assert count_shuffled_rows(Run(session, fleet, tmp_path).forecast("raw")) == 0


def test_sparse_updates_do_not_shuffle_intervening_days(session, fleet, tmp_path):
    base_df = Run(session, fleet).forecast("real")
    endpoints_df = base_df.groupBy("site_id").agg(
        F.explode(F.array(F.min("ts_utc"), F.max("ts_utc"))).alias("ts_utc")
    )
    merged_df = loads.load_forecast(
        session,
        fleet,
        tmp_path,
        hours=endpoints_df.withColumn("forecast_kwh", F.lit(-777)),
    )
    assert count_shuffled_rows(merged_df) <= 27 * endpoints_df.count()
    assert (
        values(merged_df.where("value_kwh = -777"), "data_type")
        == [REAL] * endpoints_df.count()
    )


def test_repeated_load_is_idempotent_and_rewrites_no_files(
    spark, small_fleet, tmp_path
):
    first_result = loads.load_forecast(spark, small_fleet, tmp_path).toArrow()
    files_before = list_data_files(tmp_path / "tables/forecasts")
    assert_same_rows(loads.load_forecast(spark, small_fleet, tmp_path), first_result)
    assert list_data_files(tmp_path / "tables/forecasts") == files_before != set()
