"""Test that shuffle volume when reading telemetry after a load scales with the polled data, not the full table."""

from datetime import timedelta

from suntally.plans import loads
from suntally.plans.run import Run
from tests import builders as make
from tests.builders import DAY, hourly_timestamps
from tests.comparing import count_shuffled_rows, values

NOON = hourly_timestamps(DAY)[12]
MINUTE = timedelta(minutes=1)
MONTH = timedelta(days=30)


def test_shuffles_only_samples_from_polled_device_days(spark, tmp_path):
    hours = [NOON + timedelta(hours=offset) for offset in range(31 * 24)]
    input_samples = [
        make.sample(device_id, ts, 1.0)
        for device_id in range(1, 21)
        for ts in [*hours, None]
    ]
    polled_files = [
        make.telemetry_file(1, 1, {NOON: 10.0, NOON + MINUTE: 20.0}),
        make.telemetry_file(
            2, 2, {NOON + MONTH: 30.0, NOON + MONTH + MINUTE: 40.0}, DAY + MONTH
        ),
    ]
    data_dir = make.write_tables(
        tmp_path / "data", telemetry=input_samples, landed_files=polled_files
    )
    loads.load_telemetry(spark, data_dir, tmp_path)

    # Disable broadcast joins to simulate a large table, and AQE so metrics can be read from a single plan tree.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    samples_df = Run(session, data_dir, tmp_path).table("telemetry")
    assert 4 < count_shuffled_rows(samples_df) <= 4 + 2 * 24
    assert samples_df.count() == len(input_samples) + 2
    assert values(
        samples_df.where("file_id IS NOT NULL"), "file_id", "active_power_kw"
    ) == [(1, 20.0), (2, 40.0)]
