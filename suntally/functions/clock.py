"""Date and time expressions for the market calendar.

An hour is identified by its *midpoint* timestamp (HH:30 UTC). A market day is a calendar day in Kyiv and has
23, 24 or 25 hours, numbered from 1. All calculations use epoch seconds, so results are independent of the Spark
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TIMEZONE = "Europe/Kyiv"
MINUTE = 60
HALF_HOUR = 1800
HOUR = 3600
DAY = 86400


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add seconds to a timestamp, which is assumed to have no fractional seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts) + seconds)


def make_utc_timestamp(day: Column | str, seconds: Column | int = 0) -> Column:
    """Build a timestamp from a UTC date and a time of day in seconds."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY + seconds)


def make_local_timestamp(day: Column | str, seconds: Column | int = 0) -> Column:
    """Build a timestamp from a local date and a wall-clock time of day in seconds.

    At DST transitions, an ambiguous time resolves to the earlier instant and a nonexistent time moves an hour forward.
    """
    return F.to_utc_timestamp(make_utc_timestamp(day, seconds), LOCAL_TIMEZONE)


def day_end(day: Column | str) -> Column:
    """Return the timestamp of local midnight at the end of the day."""
    return make_local_timestamp(F.date_add(day, 1))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return (F.pmod(F.unix_seconds(ts), F.lit(DAY)) / HOUR).cast("int")


def local_date(ts: Column | str) -> Column:
    return utc_date(F.from_utc_timestamp(ts, LOCAL_TIMEZONE))


def local_hour(ts: Column | str) -> Column:
    """Return the local hour of day, 0 to 23."""
    return utc_hour(F.from_utc_timestamp(ts, LOCAL_TIMEZONE))


def month_of(day: Column | str) -> Column:
    return F.trunc(day, "month")


def hours_in_day(day: Column | str) -> Column:
    seconds_in_day = F.unix_seconds(day_end(day)) - F.unix_seconds(
        make_local_timestamp(day)
    )
    return (seconds_in_day / HOUR).cast("int")


def hour_no(ts: Column | str) -> Column:
    """Return the 1-based hour number of a timestamp within its local day."""
    elapsed = F.unix_seconds(ts) - F.unix_seconds(make_local_timestamp(local_date(ts)))
    return (elapsed / HOUR).cast("int") + 1


def to_hour_midpoint(ts: Column | str) -> Column:
    """Return the midpoint of the hour containing the timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / HOUR) * HOUR + HALF_HOUR)


def is_hour_midpoint(ts: Column | str) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(HOUR * 1_000_000)) == HALF_HOUR * 1_000_000


def nth_hour_midpoint(day: Column | str, hour_number: Column) -> Column:
    """Return the midpoint of the n-th hour of a local day."""
    return add_seconds(make_local_timestamp(day), hour_number * HOUR - HALF_HOUR)


def clock_hour_midpoint(day: Column | str, clock_hour: Column) -> Column:
    """Return the midpoint of a local wall-clock hour: null in a DST gap, the earlier one in a DST overlap."""
    midpoint = make_local_timestamp(day, clock_hour * HOUR + HALF_HOUR)
    return F.when(local_hour(midpoint) == clock_hour, midpoint)


def day_hour_midpoints(
    first_day: Column | str, last_day: Column | str | None = None
) -> Column:
    """Return an array of all hour midpoints in a local day or an inclusive date range."""
    end = day_end(first_day if last_day is None else last_day)
    return F.sequence(
        add_seconds(make_local_timestamp(first_day), HALF_HOUR),
        end,
        F.expr("INTERVAL 1 HOUR"),
    )


def month_hour_midpoints(month_start: Column | str) -> Column:
    """Return an array of all hour midpoints in a local month."""
    return day_hour_midpoints(month_start, F.last_day(month_start))


def reaches_month_end(midpoints: Column | str, month_start: Column | str) -> Column:
    """Check whether the latest hour midpoint in the array falls on the last day of the month."""
    return F.coalesce(
        local_date(F.array_max(midpoints)) == F.last_day(month_start), F.lit(False)
    )


def quarter_bounds(year: Column, quarter: Column) -> tuple[Column, Column]:
    """Return the first and last day of a calendar quarter."""
    first_day = F.make_date(year, quarter * 3 - 2, F.lit(1))
    return first_day, F.last_day(F.add_months(first_day, 2))


def seconds_of_day(ts_ntz: Column | str) -> Column:
    """Return the seconds since midnight for a timestamp without time zone."""
    return (
        F.hour(ts_ntz) * HOUR
        + F.minute(ts_ntz) * MINUTE
        + F.date_part(F.lit("SECOND"), ts_ntz)
    )


def date_id(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def format_local_time(midpoint: Column | str) -> Column:
    """Format an hour midpoint as a local time, e.g. ``04:30``."""
    return F.concat(_two_digits(local_hour(midpoint)), F.lit(":30"))


def local_label(midpoint: Column | str, separator: str = " ") -> Column:
    """Format an hour midpoint as a local datetime, e.g. ``2024-03-31 04:30``."""
    return F.concat(
        local_date(midpoint).cast("string"),
        F.lit(separator),
        format_local_time(midpoint),
    )


def format_offset_datetime(midpoint: Column | str) -> Column:
    """Format an hour midpoint as a local datetime with its UTC offset, e.g. ``2024-03-31T04:30+0300``."""
    offset_hours = F.pmod(local_hour(midpoint) - utc_hour(midpoint), F.lit(24))
    return F.concat(
        local_label(midpoint, "T"), F.lit("+"), _two_digits(offset_hours), F.lit("00")
    )


def format_utc_hour_start(midpoint: Column | str) -> Column:
    """The start of a stamp's hour in UTC, like ``2024-03-15 10:00+0000``."""
    return F.concat(
        utc_date(midpoint).cast("string"),
        F.lit(" "),
        _two_digits(utc_hour(midpoint)),
        F.lit(":00+0000"),
    )


def _two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
