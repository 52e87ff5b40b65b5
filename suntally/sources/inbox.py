"""Steps that the readers of the inbox (``landed_files``) share.

Most formats depend on the order of lines, which a scan of split files does not keep. So a file is one row and
positions come from ``posexplode``. A file about one plant is then read by one task; a file about many is dealt out by
line or row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suntally.findings import ParseResult, build_findings
from suntally.functions import clock
from suntally.functions.text import split_lines

WRONG_DAY_LENGTH = "day of the wrong length"
DAY_DETAIL_COLUMNS = ("local_date", "n_hours", "expected_hours")


def filter_by_folder(files: DataFrame, *folders: str) -> DataFrame:
    return files.where(F.col("folder").isin(*folders))


def filter_by_parent_folder(files: DataFrame, parent: str) -> DataFrame:
    return files.where(F.col("folder").startswith(f"{parent}/"))


def drop_content(files: DataFrame) -> DataFrame:
    return files.drop("body", "sheets", "xlsx")


def explode_with_position(
    rows: DataFrame,
    items: Column | str,
    number: str,
    item: str,
    unless: Column | None = None,
) -> DataFrame:
    """One row per element of an array, with its position counted from 1.

    A row for which ``unless`` holds gives a single null element instead, so that it can be reported further on.
    """
    elements = F.col(items) if isinstance(items, str) else items
    if unless is not None:
        elements = F.when(unless, F.array(F.lit(None))).otherwise(elements)
    return rows.select("*", F.posexplode(elements).alias(number, item)).withColumn(
        number, F.col(number) + 1
    )


def explode_lines(files: DataFrame, unless: Column | None = None) -> DataFrame:
    """Replace ``body`` by one row per ``line_no`` and ``line``."""
    return explode_with_position(
        files, split_lines("body"), "line_no", "line", unless
    ).drop("body")


def cell(col_no: Column | int) -> Column:
    """A cell of a sheet row, counted from 1; null beyond the end of the row."""
    return F.get("cells", col_no - 1)


def with_parsed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are expensive to compute and that later steps filter on.

    The optimizer copies a projected expression into every filter that mentions it. The output of a generator is not
    copied, so each of these columns is computed once per row.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def assign_hours_by_position(rows: DataFrame, order: str) -> DataFrame:
    """Give the n-th row of each file and ``local_date`` its ``hour_no`` and the stamp ``ts_utc`` of that hour.

    Senders label the hours around a clock change in many ways, but they all list them in order. A day whose ``n_hours``
    are not its ``expected_hours`` cannot be placed, and has null stamps.
    """
    day = Window.partitionBy("file_id", "local_date").orderBy(order)
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = rows.withColumns(
        {
            "hour_no": F.row_number().over(day),
            "n_hours": F.count("*").over(whole_day),
            "expected_hours": clock.hours_in_day("local_date"),
        }
    )
    fits = F.col("n_hours") == F.col("expected_hours")
    return counted.withColumn(
        "ts_utc", F.when(fits, clock.nth_hour_midpoint("local_date", F.col("hour_no")))
    )


def align_by_position(rows: DataFrame, order: str) -> ParseResult:
    """The rows that ``count_off_hours`` can place, with ``ts_utc``, and a finding for each other day."""
    counted = assign_hours_by_position(rows, order)
    is_placed = F.col("ts_utc").isNotNull()
    unplaced_days = counted.where(~is_placed & (F.col("hour_no") == 1))
    return ParseResult(
        counted.where(is_placed).select(*rows.columns, "ts_utc"),
        report_wrong_day_length(unplaced_days),
    )


def report_wrong_day_length(days: DataFrame, *detail: str) -> DataFrame:
    return build_findings(days, WRONG_DAY_LENGTH, *detail, *DAY_DETAIL_COLUMNS)


def match_sites(rows: DataFrame, sites: DataFrame, on: str = "site") -> ParseResult:
    """Add the ``site_id`` of every plant with exactly that name or code; report each other name once per file."""
    known = sites.select("site_id", on)
    unknown = rows.select("file_id", on).distinct().join(known, on, "left_anti")
    return ParseResult(
        rows.join(known, on), build_findings(unknown, "unknown site", on)
    )
