"""Definitions of named groups of plants: lines of ``portfolio;member``, spread over any number of files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.sources.inbox import explode_lines, filter_by_folder


def ingest_portfolio_members(files: DataFrame) -> DataFrame:
    """Return distinct ``portfolio`` and ``member`` pairs. A member refers to a site, another portfolio, or both."""
    lines = explode_lines(filter_by_folder(files, "portfolios").select("body"))
    return (
        lines.where((F.col("line_no") > 1) & F.col("line").rlike(r"^[^;]+;[^;]+\z"))
        .select(
            F.substring_index("line", ";", 1).alias("portfolio"),
            F.substring_index("line", ";", -1).alias("member"),
        )
        .distinct()
    )
