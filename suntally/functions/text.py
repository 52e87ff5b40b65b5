"""Strict parsers for text in input files. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
DOTTED_DATE = "dd.MM.yyyy"

# An energy or power value: optional minus sign, digits that fit DECIMAL(15,3), at most 3 decimal places.
QUANTITY_PATTERN = r"-?(?>0*\d{1,12})(?:\.\d{1,3})?"
PRICE_PATTERN = r"-?\d+(?:\.\d{1,2})?"
COORDINATES_PATTERN = r"^\s*\(\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*\)\s*\z"


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def is_blank(text: Column | str) -> Column:
    return F.coalesce(F.trim(text) == "", F.lit(True))


def parse_quantity(text: Column) -> Column:
    return F.when(text.rlike(rf"^{QUANTITY_PATTERN}\z"), text.try_cast("decimal(15,3)"))


def parse_price(text: Column) -> Column:
    return F.when(text.rlike(rf"^{PRICE_PATTERN}\z"), text.try_cast("decimal(12,2)"))


def parse_whole_or_zero(text: Column) -> Column:
    """Parse a quantity and truncate it toward zero, for sheets where a blank or free-text cell means 0."""
    return F.coalesce(parse_quantity(text).cast("long"), F.lit(0))


def parse_date(text: Column | str, pattern: str) -> Column:
    return F.try_to_date(text, pattern)


def parse_leading_date(text: Column | str) -> Column:
    """Parse the dd.MM.yyyy date at the start of a label such as ``01.04.2024 07:00 - 08:00``."""
    return parse_date(F.substring(text, 1, len(DOTTED_DATE)), DOTTED_DATE)


def parse_coordinates(text: Column | str) -> tuple[Column, Column]:
    """Parse latitude and longitude from ``(lat,lon)``. Both are null if either fails to parse."""
    latitude, longitude = (
        F.regexp_extract(text, COORDINATES_PATTERN, n).try_cast("decimal(9,6)")
        for n in (1, 2)
    )
    return F.when(longitude.isNotNull(), latitude), F.when(
        latitude.isNotNull(), longitude
    )


def site_of_file(file_name: Column | str) -> Column:
    """Extract the plant name from a file name, mapping ``-`` to ``_``: ``North-2_032024.csv`` gives ``North_2``."""
    return F.translate(F.substring_index(file_name, "_", 1), "-", "_")


def parse_file_month(file_name: Column | str, extension: str = "xlsx") -> Column:
    """Parse the month from a file name suffix such as ``03.2024.xlsx``. ``extension`` is a regex."""
    return parse_date(
        F.regexp_extract(file_name, rf"(\d{{2}}\.\d{{4}})\.{extension}\z", 1), "MM.yyyy"
    )


def parse_folder_month(folder: Column | str, rest: str = "") -> Column:
    """The month of a folder like ``buyer/2024-03``; ``rest`` is a pattern for whatever follows the month."""
    return parse_date(
        F.regexp_extract(folder, rf"^[^/]+/(\d{{4}}-\d{{2}}){rest}\z", 1), "yyyy-MM"
    )
