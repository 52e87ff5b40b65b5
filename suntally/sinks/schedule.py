"""Export the market's daily schedule document: colon-separated text with two lines per plant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions import clock
from suntally.functions.imbalance import split_by_sign
from suntally.operators.joins import stack
from suntally.operators.ranking import assign_ids
from suntally.session import checkpoint
from suntally.sinks.files import write_lines

# Document header (formatted with the month, day and sender) and footer.
HEADER_FORMAT = "((//30817:%02d%02d:%d:++"
FOOTER = "==))"
CONSUMPTION_SUFFIX = "_1"
GENERATION_SUFFIX = "_2"
DOCUMENT_KEY = ["legal_entity", "local_date"]


def write_schedules(
    hourly_df: DataFrame, energy_column: str, sites_df: DataFrame, path: str
) -> DataFrame:
    """Write one document per legal entity and day, and return their lines."""
    lines_df = build_schedule_lines(hourly_df, energy_column, sites_df)
    write_lines(
        lines_df, path, file_per=DOCUMENT_KEY, order_by="line_no", text="line_text"
    )
    return lines_df


def build_schedule_lines(
    hourly_df: DataFrame, energy_column: str, sites_df: DataFrame
) -> DataFrame:
    """Build ``line_no`` and ``line_text`` for one document per legal entity and day, from an integer kWh column.

    One entity may own much of the fleet, so documents are not assembled in a single task here. All plant-days are
    numbered in one distributed sort, and a plant's position is its offset from the first number in its document.
    """
    senders_df = sites_df.select("site_id", "legal_entity", "w_code").dropna()
    daily_df = hourly_df.groupBy(
        "site_id", clock.local_date("ts_utc").alias("local_date")
    ).agg(
        F.sort_array(F.collect_list(F.struct("ts_utc", energy_column)))[
            energy_column
        ].alias("hours")
    )
    plant_days_df = assign_ids(
        daily_df.join(senders_df, "site_id"), "position", [*DOCUMENT_KEY, "site_id"]
    )
    documents_df = plant_days_df.groupBy(*DOCUMENT_KEY).agg(
        F.min("position").alias("first"), F.count("*").alias("n_plants")
    )
    # Checkpoint so that Spark can split the skewed join for a large entity across several tasks.
    documents_df = checkpoint(documents_df)

    consumption_line = _format_plant_line(
        CONSUMPTION_SUFFIX, F.transform("hours", lambda kwh: -split_by_sign(kwh)[1])
    )
    generation_line = _format_plant_line(
        GENERATION_SUFFIX, F.transform("hours", lambda kwh: split_by_sign(kwh)[0])
    )
    plant_lines = F.posexplode(F.array(consumption_line, generation_line)).alias(
        "side", "text"
    )
    body_df = plant_days_df.join(documents_df, DOCUMENT_KEY).select("*", plant_lines)
    header = F.format_string(
        HEADER_FORMAT, F.month("local_date"), F.dayofmonth("local_date"), "legal_entity"
    )
    return stack(
        _select_lines(documents_df, F.lit(1), header),
        _select_lines(
            body_df,
            2 * (F.col("position") - F.col("first")) + F.col("side") + 2,
            F.col("text"),
        ),
        _select_lines(documents_df, 2 * F.col("n_plants") + 2, F.lit(FOOTER)),
    )


def _format_plant_line(suffix: str, values: Column) -> Column:
    total = F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
    label = F.concat(F.lit("("), "w_code", F.lit(f"{suffix})"))
    return F.concat_ws(
        ":", label, total.cast("string"), values.cast("array<string>"), F.lit("")
    )


def _select_lines(df: DataFrame, line_no: Column, line_text: Column) -> DataFrame:
    return df.select(
        *DOCUMENT_KEY,
        line_no.cast("int").alias("line_no"),
        line_text.alias("line_text"),
    )
