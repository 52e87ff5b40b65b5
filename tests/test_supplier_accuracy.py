import re
from datetime import timedelta

from suntally.plans.studies import vendor_accuracy_by_lead
from tests import builders as make
from tests.builders import DAY, hourly_timestamps
from tests.comparing import values


def test_vintages_join_to_yield_without_broadcast_or_shuffle_by_hour(spark, tmp_path):
    first_hour, second_hour = hourly_timestamps(DAY)[:2]
    issued_at = first_hour - timedelta(hours=1)
    data_dir = make.write_tables(
        tmp_path / "data",
        metering_months=[make.metered(1, [first_hour, second_hour], v1=[10, 20])],
        vintages=[
            make.vintage(
                1, issued_at, make.supplier_file({first_hour: 1, second_hour: 2})
            ),
            make.vintage(
                2, issued_at, make.supplier_file({first_hour: 3, second_hour: ""})
            ),
            make.vintage(3, issued_at, make.supplier_file({first_hour: 4}))
            | {"supplier": "cloudy"},
            make.vintage(4, issued_at, make.supplier_file({first_hour: 5}), site_id=2),
        ],
    )
    scores_df = vendor_accuracy_by_lead(spark, data_dir, tmp_path)
    assert values(scores_df, "supplier", "lead_hours", "n_pairs", "bias") == [
        ("cloudy", 1, 1, 6),
        ("sunny", 1, 1, 7),
        ("sunny", 2, 1, 18),
    ]
    scores_df.collect()
    plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert not re.findall(r"Broadcast|Exchange hashpartitioning\([^)]*ts_utc", plan)
