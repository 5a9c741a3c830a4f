"""Date ranges and their filter predicates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spatewatch.functions import as_column


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` through the end of ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A period cannot end ({self.last}) before it starts ({self.first})"
            )

    @classmethod
    def of_years(cls, start_year: int, end_year: int | None = None) -> Period:
        """Create a period that spans one or more full calendar years."""
        return cls(date(start_year, 1, 1), date(end_year or start_year, 12, 31))

    @property
    def day_after(self) -> date:
        """The exclusive end date of the period."""
        return self.last + timedelta(days=1)

    def through(self, other: Period) -> Period:
        """Return this period extended to the end of a later one."""
        return Period(self.first, other.last)

    def holds_date(self, date_col: Column | str) -> Column:
        """Return whether a date falls within the period."""
        return as_column(date_col).between(self.first, self.last)

    def holds_time(self, timestamp_col: Column | str) -> Column:
        """Return whether a ``timestamp_ntz`` value falls within the period."""
        timestamp_col = as_column(timestamp_col)
        return (timestamp_col >= midnight(self.first)) & (
            timestamp_col < midnight(self.day_after)
        )

    def holds_text(self, text: Column | str) -> Column:
        """Return a range predicate on ISO strings that is pushed down to the scan before parsing."""
        text = as_column(text)
        return (text >= self.first.isoformat()) & (text < self.day_after.isoformat())


def midnight(day: date) -> Column:
    """Return the start of a day as ``timestamp_ntz``, regardless of the session time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` value to the first day of its month."""
    return F.trunc(as_column(date_col).cast("date"), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)
