"""Tests for selecting the highest-version forecast update for each hour."""

from pyspark.sql import functions as F

from suntally.operators.forecasts import highest_update
from tests.builders import DAY, hourly_timestamps
from tests.comparing import values

LEAST, MOST = -(2**63), 2**63 - 1


def test_version_takes_precedence_over_value_without_sorting(spark):
    rows = [
        (1, 1, MOST),
        (1, 2, LEAST),
        (2, 2**31 - 1, MOST - 1),
        (2, 2**31 - 1, MOST),
        (3, 1, -5),
    ]
    rows += [(site_id, None, 0) for site_id in (1, 2, 3, 4, 4)]
    updates_df = spark.createDataFrame(
        rows, "site_id BIGINT, update_version INT, forecast_kwh BIGINT"
    )
    latest_df = highest_update(
        updates_df.withColumns(
            {"local_date": F.lit(DAY), "ts_utc": F.lit(hourly_timestamps(DAY)[0])}
        )
    )
    assert "Sort" not in latest_df._jdf.queryExecution().executedPlan().toString()
    assert values(latest_df, *updates_df.columns) == [
        (1, 2, LEAST),
        (2, 2**31 - 1, MOST),
        (3, 1, -5),
        (4, None, 0),
    ]
