from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from suntally.functions import numbers, text
from suntally.functions.imbalance import imbalance_prices

whole_kwh = st.integers(-40, 40) | st.integers(-(10**12), 10**12)


def apply(spark, column_fn, inputs: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(item,) for item in inputs], f"item {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("item"))).collect()]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(whole_kwh, whole_kwh), min_size=30, max_size=100))
def test_ratio_is_exact_quotient_rounded_half_even(spark, pairs):
    pairs = [*pairs, (1, 8), (3, 8), (-1, 8), (201, 200), (5, 0), (0, 0)]
    actual = (
        spark.createDataFrame(pairs, "a long, b long")
        .select(numbers.ratio(F.col("a"), F.col("b")))
        .collect()
    )
    assert [row[0] for row in actual] == [
        round(Fraction(a, b), 2) if b else None for a, b in pairs
    ]


def test_imbalance_prices_round_ties_to_even(spark):
    def build_price_array(price):
        return F.array(*imbalance_prices(price, price))

    actual = apply(
        spark, build_price_array, [Decimal("10.10"), Decimal("10.30")], "decimal(12,2)"
    )
    assert actual == [
        [Decimal("9.60"), Decimal("10.60")],
        [Decimal("9.78"), Decimal("10.82")],
    ]


def test_numeric_parsers_accept_only_plain_decimals(spark):
    assert apply(spark, text.parse_quantity, ["12", "-0.125", "007"]) == [
        12,
        Decimal("-0.125"),
        7,
    ]
    invalid_inputs = [
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "1,5",
        "1.2345",
        "9" * 13,
    ]
    assert apply(spark, text.parse_quantity, invalid_inputs) == [None] * len(
        invalid_inputs
    )
    assert apply(spark, text.parse_price, ["1.25", "1.255"]) == [Decimal("1.25"), None]
    assert apply(spark, text.parse_whole_or_zero, ["12.9", "-3.7", "none", None]) == [
        12,
        -3,
        0,
        0,
    ]


def test_both_coordinates_are_null_if_either_is_invalid(spark):
    locations = [
        "(46.5,30.25)",
        "( -1.1234565 , 2 )",
        "(46.5,)",
        "(4600,30)",
        "unknown",
        None,
    ]
    actual = apply(
        spark, lambda location: F.array(*text.parse_coordinates(location)), locations
    )
    assert actual == [
        [Decimal("46.5"), Decimal("30.25")],
        [Decimal("-1.123457"), 2],
        *[[None, None]] * 4,
    ]


def test_extracts_site_from_file_name(spark):
    assert apply(
        spark, text.site_of_file, ["North-2.1_032024.csv", "Явір_a_b.csv"]
    ) == ["North_2.1", "Явір"]
