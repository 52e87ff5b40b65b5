"""Date range and site filters that define the scope of a run."""

import calendar
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from suntally.functions.clock import make_local_timestamp


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def period_bounds(
    year: int | None, month: int | None
) -> tuple[date | None, date | None]:
    """Return the first and last date of a month or year, or ``(None, None)`` (unbounded) if neither is given."""
    if year is None:
        if month is not None:
            raise ValueError("A month needs its year")
        return None, None
    if month is None:
        return date(year, 1, 1), date(year, 12, 31)
    return date(year, month, 1), month_end(date(year, month, 1))


@dataclass(frozen=True)
class Scope:
    """An inclusive range of local dates and a set of sites. A field set to ``None`` applies no filter.

    The predicates compare stored columns with literals, so they are pushed down to the Parquet scan. A set of sites
    too large for a literal list, such as a portfolio, is passed as a DataFrame of IDs and applied as a semi join.
    """

    first_date: date | None = None
    last_date: date | None = None
    site_ids: list[int] | DataFrame | None = None

    def days(self) -> Column:
        return _between("local_date", self.first_date, self.last_date)

    def date_ids(self) -> Column:
        """Return a predicate matching ``date_id`` values (yyyyMMdd integers) within the date range."""
        return _between(
            "date_id",
            *(
                day and int(f"{day:%Y%m%d}")
                for day in (self.first_date, self.last_date)
            ),
        )

    def months(self) -> Column:
        """Return a predicate matching ``month_start`` values whose month overlaps the date range."""
        return _between(
            "month_start",
            self.first_date and self.first_date.replace(day=1),
            self.last_date,
        )

    def instants(self, timestamp_column: str) -> Column:
        """Return a predicate matching timestamps whose local date is within the date range."""
        predicate = F.lit(True)
        if self.first_date is not None:
            predicate &= F.col(timestamp_column) >= make_local_timestamp(
                F.lit(self.first_date)
            )
        if self.last_date is not None:
            predicate &= F.col(timestamp_column) < make_local_timestamp(
                F.date_add(F.lit(self.last_date), 1)
            )
        return predicate

    def plants(self) -> Column:
        return (
            F.lit(True)
            if self.site_ids is None
            else F.col("site_id").isin(self.site_ids)
        )

    def with_history(self) -> "Scope":
        """Return a copy of this scope with no lower date bound."""
        return replace(self, first_date=None)

    def between(self, first_date: date | None, last_date: date | None) -> "Scope":
        return replace(self, first_date=first_date, last_date=last_date)


def _between(
    date_column: str, lower_bound: date | int | None, upper_bound: date | int | None
) -> Column:
    predicate = F.lit(True)
    if lower_bound is not None:
        predicate &= F.col(date_column) >= lower_bound
    if upper_bound is not None:
        predicate &= F.col(date_column) <= upper_bound
    return predicate
