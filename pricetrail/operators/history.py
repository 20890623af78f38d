"""Detect price changes and build an SCD Type 2 price history from them.

A line starts a new version if its price is not exactly that of the item's previous line, so reverting to an earlier
price also starts one. Changes are detected at second precision but reported at daily grain: two changes on one day
produce a version that ends the day before it starts. Such versions are kept to record that the price was charged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.ordered import with_window_measures, row_number, lag
from pricetrail.distributed.runs import collapse_runs
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.distributed.sizing import draw_pilot_sample
from pricetrail.functions.dates import day_before, sale_date
from pricetrail.functions.sales import (
    BOTTLE,
    OPEN_END_DATE,
    price_or_null,
    price_differs,
    sale_order,
)
from pricetrail.operators.price_levels import compute_usual_prices
from pricetrail.operators.selection import (
    filter_complete_sales,
    filter_has_item,
    filter_by_tag,
)

INTERVAL_COLUMNS = ("item", "version_no", "price", "valid_from", "valid_to")
HISTORY_COLUMNS = (
    "item",
    "version_no",
    "price",
    "unit_cost",
    "valid_from",
    "valid_to",
    "item_type",
)
_STORED_COLUMNS = (*INTERVAL_COLUMNS, "line_id", "sold_at")


def price_history(
    lines: DataFrame,
    tag: str = BOTTLE,
    unit_cost: int = 0,
    open_end: date = OPEN_END_DATE,
) -> DataFrame:
    """Build the price history of items containing `tag`, backdating first versions to the table's earliest sale.

    The input is scanned twice: once for that date and a sample used to plan window blocks, and once in full.
    """
    observation = Observation()
    observed_lines = lines.select("line_id", "item", "sold_at").observe(
        observation, sale_date(F.min("sold_at")).alias("origin")
    )
    sample = stage_to_parquet(
        draw_pilot_sample(filter_by_tag(observed_lines, tag)), "pilot"
    )
    versions = _build_versions(
        _plan_sale_order_blocks(filter_by_tag(lines, tag), pilot=sample)
    )
    intervals = _with_validity(versions, observation.get["origin"], open_end)
    return with_report_columns(intervals, tag, unit_cost).select(*HISTORY_COLUMNS)


def build_price_intervals(
    lines: DataFrame,
    origin: date | None,
    open_end: date = OPEN_END_DATE,
    carrying: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item version, with `INTERVAL_COLUMNS` and the `line_id` and `sold_at` of its first line.

    Each item's first version is valid from `origin` and its last until `open_end`. `carrying` lists additional columns
    to pass through from the first line.
    """
    versions = _build_versions(_plan_sale_order_blocks(lines, *carrying))
    return _with_validity(versions, origin, open_end).select(
        *_STORED_COLUMNS, *carrying
    )


def extend_price_intervals(
    base_versions: DataFrame, lines: DataFrame, origin: date | None
) -> DataFrame:
    """Compute `build_price_intervals` incrementally from stored versions, without rereading earlier lines.

    Args:
        base_versions: At most one stored version per item. If superseded, it is returned with an updated `valid_to`.
        lines: The lines after each item's base version, or all lines of an item that has none.
        origin: The `valid_from` date of a new item's first version.
    """
    columns = ["line_id", "item", "sold_at", price_or_null().alias("price")]
    stored_rows = base_versions.select(
        *columns,
        F.lit(False).alias("is_new"),
        F.col("version_no").alias("advance"),
        "valid_from",
    )
    new_rows = filter_has_item(lines).select(
        *columns, F.lit(True).alias("is_new"), F.lit(1).alias("advance")
    )
    all_rows = stored_rows.withColumnRenamed("valid_from", "stored_from").unionByName(
        new_rows, allowMissingColumns=True
    )
    versions = _build_versions(
        WindowBlocks.plan(
            all_rows,
            ["item"],
            ["is_new", *sale_order()],
            pilot=draw_pilot_sample(new_rows),
        ),
        "advance",
    )
    return (
        _with_validity(
            versions.filter(F.col("is_new") | ~F.col("is_last")), origin, OPEN_END_DATE
        )
        .withColumn(
            "valid_from",
            F.when(F.col("is_new"), F.col("valid_from")).otherwise(
                F.col("stored_from")
            ),
        )
        .select(*_STORED_COLUMNS)
    )


def with_report_columns(
    intervals: DataFrame, tag: Column | str, unit_cost: int = 0
) -> DataFrame:
    """Add the constant report columns: a `unit_cost` placeholder and `item_type`, the tag that selected the item."""
    return intervals.withColumns(
        {"unit_cost": F.lit(unit_cost), "item_type": F.lit(tag)}
    )


def flag_price_changes(lines: DataFrame) -> DataFrame:
    """Number each item's lines in sale order, and add the previous price and a change flag."""
    flagged = with_window_measures(
        _plan_sale_order_blocks(lines),
        sale_no=row_number(),
        previous_price=lag("price"),
    )
    return flagged.select(
        "line_id",
        "item",
        "sale_no",
        sale_date().alias("sale_date"),
        "price",
        "previous_price",
        price_differs("previous_price").alias("changed"),
    )


def get_price_changes(lines: DataFrame) -> DataFrame:
    """Return the first line of each run of equal prices: `line_id`, `item`, `sold_at`, `price` and `previous_price`."""
    return with_window_measures(
        _plan_sale_order_blocks(lines), previous_price=lag("price")
    ).filter(price_differs("previous_price"))


def build_change_log(lines: DataFrame) -> DataFrame:
    """Build the price change log, with `version_no` giving the order of each item's changes."""
    changes = _build_versions(_plan_sale_order_blocks(lines)).select(
        "line_id", "item", "sold_at", "price", "version_no"
    )
    return changes.withColumns(
        {"sale_date": sale_date(), "change_in_price": F.lit(True)}
    )


def build_day_grain_intervals(
    lines: DataFrame, origin: date | None, open_end: date = OPEN_END_DATE
) -> DataFrame:
    """Build a history from each day's most frequent price, so that every version covers at least one day."""
    item_window = Window.partitionBy("item").orderBy("sold_at")
    versions = (
        compute_usual_prices(
            filter_complete_sales(lines), "item", sale_date().alias("sold_at")
        )
        .withColumn("previous_price", F.lag("price").over(item_window))
        .filter(price_differs("previous_price"))
        .withColumn("version_no", F.row_number().over(item_window).cast("long"))
        .withColumn("next_sold_at", F.lead("sold_at").over(item_window))
    )
    return _with_validity(versions, origin, open_end).select(*INTERVAL_COLUMNS)


def _plan_sale_order_blocks(
    lines: DataFrame, *carrying: str, pilot: DataFrame | None = None
) -> WindowBlocks:
    sales = filter_has_item(lines).select(
        "line_id", "item", "sold_at", price_or_null().alias("price"), *carrying
    )
    return WindowBlocks.plan(sales, ["item"], sale_order(), pilot)


def _build_versions(
    sale_blocks: WindowBlocks, increment_col: str | None = None
) -> DataFrame:
    runs = collapse_runs(
        sale_blocks, "price", ahead=["sold_at"], counts_as=increment_col
    )
    return runs.withColumnRenamed("run_no", "version_no")


def _with_validity(
    versions: DataFrame, origin: date | None, open_end: date
) -> DataFrame:
    backdated_start = F.when(F.col("version_no") == 1, F.lit(origin).cast("date"))
    return versions.withColumns(
        {
            "valid_from": F.coalesce(backdated_start, sale_date()),
            "valid_to": day_before(sale_date("next_sold_at"), otherwise=open_end),
        }
    )
