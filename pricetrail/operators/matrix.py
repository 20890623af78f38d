"""Count regular sales by date and price, in long format or as a matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.ordered import with_window_measures, group_total, row_number
from pricetrail.distributed.scratch import materialize
from pricetrail.distributed.sizing import draw_pilot_sample
from pricetrail.functions.dates import sale_date
from pricetrail.functions.notation import to_plain_decimal
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions
from pricetrail.operators.price_levels import count_lines_by_price
from pricetrail.operators.selection import (
    filter_complete_sales,
    replace_nan_with_null,
    filter_by_items,
    regular,
)


def count_daily_prices(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Count lines per item, date and price. Rank 1 is the day's most frequent price, the lowest on a tie."""
    sales = regular(filter_complete_sales(lines), exclusions)
    date_col = sale_date().alias("sale_date")
    counts, sample_counts = (
        count_lines_by_price(df, "item", date_col)
        for df in (sales, draw_pilot_sample(sales))
    )
    frequency_blocks = WindowBlocks.plan(
        counts, ["item", "sale_date"], [-F.col("line_count"), "price"], sample_counts
    )
    ranked = with_window_measures(
        frequency_blocks, price_rank=row_number(), day_lines=group_total("line_count")
    )
    return ranked.select(
        "item",
        "sale_date",
        F.col("price_rank").cast("int"),
        "price",
        "line_count",
        "day_lines",
    )


def build_matrix_columns(
    lines: DataFrame, item: str, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Return a row per column of an item's matrix: `column_no` by ascending `price`, and a map of `counts` by date."""
    sales = replace_nan_with_null(
        regular(filter_by_items(lines, item), exclusions)
    ).dropna(subset=["sold_at", "price"])
    counts_by_date = F.map_from_entries(
        F.collect_list(F.struct("sale_date", "line_count"))
    )
    matrix_columns = (
        count_lines_by_price(sales, sale_date().alias("sale_date"))
        .groupBy("price")
        .agg(counts_by_date.alias("counts"))
    )
    return with_window_measures(
        WindowBlocks.plan(materialize(matrix_columns), [], ["price"]),
        column_no=row_number(),
    )


def build_matrix_cells(matrix_columns: DataFrame) -> DataFrame:
    """Explode `build_matrix_columns` output into one row per sale date and price, filling missing counts with 0."""
    sale_dates = (
        matrix_columns.select(F.explode(F.map_keys("counts")).alias("day"))
        .agg(F.collect_set("day"))
        .scalar()
    )
    cells = matrix_columns.withColumn("dates", sale_dates).withColumn(
        "sale_date", F.explode("dates")
    )
    line_count = F.zeroifnull(F.try_element_at("counts", "sale_date"))
    return cells.select(
        "sale_date",
        F.col("column_no").cast("int"),
        "price",
        line_count.alias("line_count"),
    )


def render_matrix_sheets(matrix_columns: DataFrame, prices_per_sheet: int) -> DataFrame:
    """Render `build_matrix_columns` output as CSV: one `line` per `sheet` and `sale_date` (null for the header).

    A sheet has up to `prices_per_sheet` prices. Unlike a pivot, this needs no list of prices, so any number is allowed.
    """
    headers = matrix_columns.select(
        "column_no", to_plain_decimal(F.col("price")).alias("text")
    )
    cells = build_matrix_cells(matrix_columns).select(
        "sale_date", "column_no", F.col("line_count").cast("string").alias("text")
    )
    fields = F.sort_array(F.collect_list(F.struct("column_no", "text")))["text"]
    return (
        headers.unionByName(cells, allowMissingColumns=True)
        .groupBy(
            F.ceil(F.col("column_no") / prices_per_sheet).alias("sheet"), "sale_date"
        )
        .agg(
            F.concat_ws(
                ",",
                F.coalesce(F.col("sale_date").cast("string"), F.lit("Sale_Date")),
                fields,
            ).alias("line")
        )
    )


def pivot_by_price(
    counts: DataFrame, prices: Sequence[float] | None = None
) -> DataFrame:
    """Pivot `count_daily_prices` output for a few items into a zero-filled table. Price 3.6 becomes column `p_3_6`.

    If `prices` is omitted, Spark infers them in ascending order and fails beyond `spark.sql.pivotMaxValues`.
    """
    keys = ["item", "sale_date"]
    pivoted = (
        counts.groupBy(*keys).pivot("price", prices and list(prices)).sum("line_count")
    )
    return pivoted.toDF(
        *keys,
        *(f"p_{price.replace('.', '_')}" for price in pivoted.columns[len(keys) :]),
    ).fillna(0)
