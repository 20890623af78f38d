"""Predicates and derived columns for sale lines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags in an item name that identify its serving type: bottle, glass or draught.
BOTTLE = "Btl"
GLASS = "Gls"
PINT = "Pint"
SERVINGS = (BOTTLE, GLASS, PINT)

# Sentinel end date for a price that is still in effect.
OPEN_END_DATE = date(2099, 12, 31)


@dataclass(frozen=True)
class Exclusions:
    """Table numbers and payment types whose sales do not reflect menu prices. Nulls never match a rule."""

    tables: tuple[int, ...] = ()
    payments: tuple[str, ...] = ()

    def matches(self) -> Column:
        """Check whether a sale line is excluded. The result is never null."""
        is_excluded = F.col("table_no").isin(*self.tables) | F.col("payment").isin(
            *self.payments
        )
        return F.coalesce(is_excluded, F.lit(False))

    def reason(self) -> Column:
        """Return the first matching exclusion rule, such as 'table_100' or 'credit', or 'kept' if none matches."""
        table_reasons = (
            F.when(F.col("table_no") == table, f"table_{table}")
            for table in self.tables
        )
        payment_reasons = (
            F.when(F.col("payment") == payment, payment.lower())
            for payment in self.payments
        )
        return F.coalesce(*table_reasons, *payment_reasons, F.lit("kept"))


# Excludes house tables and bills charged to an account.
HOUSE_AND_CREDIT = Exclusions(tables=(100, 200), payments=("Credit",))


def price_or_null() -> Column:
    """Replace NaN prices with null. Spark treats NaN as equal to NaN, which would merge missing prices into one run."""
    return F.when(~F.isnan("price"), F.col("price"))


def is_finite(col_name: str = "price") -> Column:
    """Check that a value is neither NaN nor infinite.

    A range check is enough because Spark orders NaN above infinity, and it allows predicate pushdown.
    """
    return (F.col(col_name) > float("-inf")) & (F.col(col_name) < float("inf"))


def finite_price() -> Column:
    """Return the price if it is finite, otherwise null."""
    return F.when(is_finite(), F.col("price"))


def price_differs(other: Column | str) -> Column:
    """Check whether the price is not exactly `other`. A null price differs from every value, including null."""
    return F.coalesce(
        F.col("price") != (F.col(other) if isinstance(other, str) else other),
        F.lit(True),
    )


def sale_order() -> list[Column]:
    """Return the sort keys for sales: timestamp with nulls last, then ingestion order as a tiebreaker."""
    return [F.col("sold_at").isNull(), F.col("sold_at"), F.col("line_id")]


def sale_order_struct(*value_cols: str) -> Column:
    """Build a struct that sorts timestamped lines in sale order, so `min` and `max` also return their `value_cols`."""
    return F.struct("sold_at", "line_id", *value_cols)


def most_frequent(value_col: str, count_col: str = "line_count") -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by the smallest value."""
    return F.min(
        F.struct((-F.col(count_col)).alias("rank"), F.col(value_col).alias("value"))
    )["value"]
