"""Test the generic operators against brute-force results, using data skewed toward one key."""

import random
from datetime import date

import pytest

from suntally.operators.joins import asof_join, interval_join
from suntally.operators.portfolios import resolve_portfolios
from suntally.operators.ranking import assign_ids
from tests import builders as make
from tests.comparing import values


def skewed_key(rng: random.Random) -> int:
    return rng.choice([0, 0, rng.randrange(8)])


def test_asof_join(spark):
    rng = random.Random(1)
    events = [
        (skewed_key(rng), rng.randrange(50), rng.randrange(1000)) for _ in range(300)
    ]
    probes = sorted({(rng.randrange(10), rng.randrange(50)) for _ in range(200)})
    joined_df = asof_join(
        spark.createDataFrame(probes, "key int, time int"),
        spark.createDataFrame(events, "key int, time int, value int"),
        ["key"],
        "time",
        "value",
    )
    assert values(joined_df, "key", "time", "value") == [
        (
            key,
            time,
            max(
                (value for k, t, value in events if k == key and t <= time),
                default=None,
            ),
        )
        for key, time in probes
    ]


def test_interval_join(spark):
    rng = random.Random(2)
    week = make.days(date(2024, 1, 1), 7)
    intervals = [
        (skewed_key(rng), rng.choice(week), rng.choice(week), row_id)
        for row_id in range(60)
    ]
    probes = [(key, day) for key in range(9) for day in week]
    joined_df = interval_join(
        spark.createDataFrame(probes, "key int, day date"),
        spark.createDataFrame(
            intervals, "key int, valid_from date, valid_to date, id int"
        ),
        ["key"],
        "day",
        tie_break="id",
    )

    def find_expected_id(key: int, day: date) -> int | None:
        matches = [
            (start, row_id)
            for k, start, end, row_id in intervals
            if k == key and start <= day <= end
        ]
        return max(matches)[1] if matches else None

    assert values(joined_df, "key", "day", "id") == [
        (key, day, find_expected_id(key, day)) for key, day in probes
    ]


def test_ids_are_consecutive_across_range_partitions(spark):
    df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 7, id % 50) AS key", "xxhash64(id) AS tie"
    )
    numbered_df = assign_ids(df, "id", ["key", "tie"], after=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [row_id for *_, row_id in values(numbered_df, "key", "tie", "id")] == list(
        range(11, 200_011)
    )
    assert assign_ids(df.limit(0), "id", ["key"]).count() == 0


@pytest.mark.parametrize("budget", [200, 1_000_000])
def test_portfolios_resolve_through_long_cycle_with_shortcut(spark, budget):
    length = 40
    cycle_edges = [(f"p{n}", f"p{(n + 1) % length}") for n in range(length)]
    members = [
        *cycle_edges,
        ("p2", "p30"),
        ("p5", "p5"),
        (f"p{length - 1}", "Alder"),
        ("empty", "nobody"),
    ]
    resolved_df = resolve_portfolios(
        spark.createDataFrame(members, "portfolio string, member string"),
        make.table(spark, "sites", [make.site(1, "Alder")]),
        shortcut_budget=budget,
    )
    assert dict(values(resolved_df, "portfolio", "depth")) == {
        f"p{n}": 13 - n if n <= 2 else length - n for n in range(length)
    }


def test_high_degree_portfolio_does_not_cause_join_explosion(spark):
    ids_df = spark.range(50_000)
    edge_exprs = [
        "concat('above', id), 'hub'",
        "'hub', concat('below', id)",
        "concat('below', id), 'Alder'",
    ]
    members_df = ids_df.selectExpr(
        f"stack(3, {', '.join(edge_exprs)}) AS (portfolio, member)"
    )
    resolved_df = resolve_portfolios(
        members_df, make.table(spark, "sites", [make.site(1, "Alder")])
    )
    assert values(resolved_df.groupBy("depth").count(), "depth", "count") == [
        (1, 50_000),
        (2, 1),
        (3, 50_000),
    ]
