"""Window frames and row-position predicates shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def period_window(*order: Column | str) -> WindowSpec:
    """Return an unpartitioned window for tables with one row per day or month, which stay small at any input size."""
    return Window.orderBy(*order)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return the frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return the frame of the entire partition. The ordering is preserved so it shares a sort with the other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def is_first_row(window: WindowSpec) -> Column:
    """Check whether the current row is the first in its window partition."""
    return F.lag(F.lit(False), 1, True).over(window)


def is_last_row(window: WindowSpec) -> Column:
    """Check whether the current row is the last in its window partition."""
    return F.lead(F.lit(False), 1, True).over(window)
