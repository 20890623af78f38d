"""Apply the change feed of late-arriving lines, corrections and voids.

The most recently issued update for each line takes precedence, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import sale_date
from pricetrail.functions.parsing import HEADERS
from pricetrail.functions.sales import sale_order_struct
from pricetrail.operators.selection import filter_complete_sales, replace_nan_with_null

VOID = "void"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by `line_id`, keeping the one with the highest `update_id`.

    Each row has a `voided` flag and the six updated fields, which are null for voided lines. `update_count` is the
    number of rows for that line in `updates`.
    """
    is_voided = F.col("change_kind") == VOID
    fields = (F.when(~is_voided, F.col(name)).alias(name) for name in HEADERS)
    latest = F.max_by(
        F.struct("update_id", is_voided.alias("voided"), *fields), "update_id"
    )
    latest_updates = (
        replace_nan_with_null(updates)
        .groupBy("line_id")
        .agg(F.count("*").alias("update_count"), latest.alias("latest"))
    )
    return latest_updates.select("line_id", "update_count", "latest.*")


def apply_line_updates(lines: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the output of `get_latest_updates` into the sale lines and drop voided lines."""
    unchanged_lines = lines.join(
        latest_updates.select("line_id"), "line_id", "left_anti"
    ).select("line_id", *HEADERS)
    return unchanged_lines.unionByName(
        latest_updates.filter(~F.col("voided")).select("line_id", *HEADERS)
    )


def get_affected_items(lines: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the distinct items with a line inserted, updated or deleted by the output of `get_latest_updates`."""
    superseded_lines = lines.join(
        latest_updates.select("line_id"), "line_id", "left_semi"
    )
    return (
        superseded_lines.select("item")
        .unionByName(latest_updates.select("item"))
        .dropna()
        .distinct()
    )


def restate_closing_prices(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the closing prices that the updates change, add or remove, recomputing only the affected item days."""
    columns = ["line_id", "item", "sold_at", "price", sale_date().alias("sale_date")]
    day_keys = ["item", "sale_date"]
    latest_updates = materialize(get_latest_updates(updates))
    superseded_ids = latest_updates.select("line_id", F.lit("old").alias("only_in"))
    existing_sales = filter_complete_sales(lines).select(*columns)
    upserts = filter_complete_sales(latest_updates).select(
        *columns, F.lit("new").alias("only_in")
    )

    affected_days = (
        existing_sales.join(superseded_ids, "line_id")
        .unionByName(upserts)
        .select(*day_keys)
        .distinct()
    )
    sales = (
        lookup_join(existing_sales, affected_days, day_keys, "left_semi")
        .join(superseded_ids, "line_id", "left")
        .unionByName(upserts)
    )
    closing_prices = (
        F.max(
            F.when(
                F.coalesce("only_in", F.lit(version)) == version,
                sale_order_struct("price"),
            )
        )["price"].alias(f"{version}_price")
        for version in ("old", "new")
    )
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    outcome = (
        F.when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .otherwise("changed")
    )
    restated = (
        sales.groupBy(*day_keys)
        .agg(*closing_prices)
        .filter(~old_price.eqNullSafe(new_price))
    )
    return restated.select(*day_keys, outcome.alias("outcome"), old_price, new_price)
