"""Read rows from inbox workbooks stored either as text grids or as binary XLSX content."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.sources.inbox import explode_with_position, drop_content
from suntally.sources.workbooks import decode_workbooks

# Excel stores dates as the number of days since this epoch.
EXCEL_EPOCH = "1899-12-30"


def as_price(number: Column) -> Column:
    return F.bround(number, 2)


def as_quantity(number: Column) -> Column:
    return number - number % F.lit(Decimal("0.001"))


def read_sheet_rows(
    files: DataFrame, round_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace file content with one row per ``sheet_no``, ``sheet`` and ``row_no``, with its ``cells`` as text.

    ``last_row`` is an upper bound on a sheet's ``row_no``. Binary workbooks are never decoded into a single row, so
    they can be any size. Their dates are formatted as yyyy-MM-dd, and ``round_fn`` limits their decimal places.
    """
    metadata_cols = drop_content(files).columns
    sheets = explode_with_position(files, "sheets", "sheet_no", "tab")
    sheets = sheets.withColumns(
        {"sheet": F.col("tab.sheet"), "last_row": F.size("tab.grid")}
    )
    rows = explode_with_position(sheets, "tab.grid", "row_no", "cells")
    rows = rows.select(
        *metadata_cols, "sheet_no", "sheet", "last_row", "row_no", "cells"
    )
    binary_files = files.where(F.isnull("sheets") & F.isnotnull("xlsx"))
    if binary_files.isEmpty():
        return rows
    cells = decode_workbooks(binary_files).select(
        *metadata_cols, "last_row", F.inline("cells")
    )
    sparse_cells = F.sort_array(
        F.collect_list(F.struct("col_no", _format_cell(round_fn).alias("text")))
    ).alias("filled")
    decoded = cells.groupBy(*rows.drop("cells").columns).agg(sparse_cells)
    return rows.unionByName(
        decoded.withColumn("cells", _to_dense_array(F.col("filled"))).drop("filled")
    )


def _format_cell(round_fn: Callable[[Column], Column]) -> Column:
    """Format a cell as text. Numbers are first rounded to 9 decimal places to remove floating-point error."""
    number = F.col("number_value")
    number_text = (
        round_fn(number.try_cast("decimal(30,9)")).cast("decimal(30,3)").cast("string")
    )
    date_text = F.date_add(
        F.lit(EXCEL_EPOCH).cast("date"), number.try_cast("int")
    ).cast("string")
    return F.coalesce(
        "text_value",
        F.when(F.col("is_date"), date_text),
        F.regexp_replace(number_text, r"\.?0*\z", ""),
    )


def _to_dense_array(sparse_cells: Column) -> Column:
    """Convert cells sorted by ``col_no`` to a null-padded text array, keeping one value per position."""

    def pad_with_nulls(cell: Column, index: Column) -> Column:
        offset = cell["col_no"] - F.zeroifnull(F.get(sparse_cells, index - 1)["col_no"])
        return F.when(
            offset > 0,
            F.array_append(
                F.array_repeat(F.lit(None).cast("string"), offset - 1), cell["text"]
            ),
        )

    return F.flatten(F.array_compact(F.transform(sparse_cells, pad_with_nulls)))
