"""Date parsing and reporting periods for postings. All expressions are independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with optional fractional seconds (group 1), followed by an optional Z or UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, truncated to microseconds. Return null for invalid input.

    A plain cast is too lenient (it accepts '2024' or ' 2024-1-1') and ignores the offset.
    """
    local_time = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return local_time - F.make_dt_interval(mins=offset)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def month_start(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def year_number(time: Column) -> Column:
    return F.year(time).cast("bigint")


def month_number(time: Column) -> Column:
    return F.month(time).cast("bigint")


def year_month_label(time: Column) -> Column:
    """Format a timestamp as year and unpadded month, e.g. '2023-6'. Return '-' for null."""
    return F.coalesce(
        F.concat(F.year(time).cast("string"), F.lit("-"), F.month(time).cast("string")),
        F.lit("-"),
    )


@dataclass(frozen=True)
class ReportingYears:
    """Boundaries of two reporting years. Each field is the first day of a month and represents that whole month."""

    last_from: date = date(2022, 6, 1)
    current_from: date = date(2023, 6, 1)
    current_through: date = date(2024, 6, 1)

    def by_calendar(self, time: Column) -> Column:
        """Classify a timestamp by calendar month as 'current_year', 'last_year' or the string 'null'."""
        return _reporting_period(
            month_start(time), self.last_from, self.current_from, self.current_through
        )

    def by_label(self, time: Column) -> Column:
        """Classify a timestamp like `by_calendar`, but compare unpadded year-month labels lexicographically.

        '2023-10' sorts before '2023-6', so October to December are assigned one year too early. This is
        the yearly mart's legacy behavior; new reports should use `by_calendar`.
        """
        months = (self.last_from, self.current_from, self.current_through)
        return _reporting_period(
            year_month_label(time), *(f"{month.year}-{month.month}" for month in months)
        )


DEFAULT_YEARS = ReportingYears()


def _reporting_period(
    month: Column,
    last_from: date | str,
    current_from: date | str,
    current_through: date | str,
) -> Column:
    return (
        F.when(month.between(current_from, current_through), "current_year")
        .when(month.between(last_from, current_from), "last_year")
        .otherwise("null")
    )
