"""Date expressions. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD_DAYS = 28


def sale_date(timestamp: Column | str = "sold_at") -> Column:
    """Return the calendar date of a sale timestamp. After midnight, this differs from the business date."""
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def period_number(day: Column | str | date) -> Column | int:
    """Return the index of a date's four-week period, which streaming jobs use as a table partition key."""
    if isinstance(day, date):
        return (day - date(1970, 1, 1)).days // _PERIOD_DAYS
    return F.floor(F.unix_date(day) / _PERIOD_DAYS)


def sale_month() -> Column:
    """Return the first day of the month of the sale."""
    return month_start(sale_date())


def month_label(day: Column | str, missing: str = "unknown") -> Column:
    """Format a date as yyyy-MM, or return `missing` if it is null."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(missing))


def day_before(day: Column | str, otherwise: Column | date | None) -> Column:
    """Return the previous day, or `otherwise` if null. Used to derive an interval's end from the next one's start."""
    return F.coalesce(F.date_sub(day, 1), F.lit(otherwise).cast("date"))


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` to `end`, inclusive. An empty range or a null bound produces no rows."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row with the first day of each month that overlaps the range from `start` to `end`."""
    months = F.sequence(
        month_start(start), month_start(end), F.make_ym_interval(months=F.lit(1))
    )
    return F.explode(F.when(start <= end, months))


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours, for comparison with timestamp differences."""
    return F.make_dt_interval(hours=F.lit(hours))
