"""Single-item CSV reports: the daily price series and the day-by-price matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions
from pricetrail.operators.matrix import (
    build_matrix_cells,
    build_matrix_columns,
    render_matrix_sheets,
)
from pricetrail.operators.period import Calendar
from pricetrail.operators.selection import filter_by_items
from pricetrail.operators.series import build_daily_price_series
from pricetrail.sinks.csv_reports import write_ordered_csv, write_sheets


def publish_item_report(
    lines: DataFrame, item: str, out_dir: str, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> None:
    """Write the item's `Daily_Prices` series for charting, and its price matrix."""
    series = build_daily_price_series(
        filter_by_items(lines, item), Calendar.of(lines), exclusions
    )
    write_ordered_csv(
        series,
        f"{out_dir}/Daily_Prices",
        ["sale_date"],
        {"sale_date": "Sale_Date", "price": "Price"},
    )
    publish_price_matrix(lines, item, out_dir, exclusions=exclusions)


def publish_price_matrix(
    lines: DataFrame,
    item: str,
    out_dir: str,
    sheet_width: int = 16_000,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Write the matrix to `Price_Matrix` in wide format and return its cells.

    Price columns beyond `sheet_width` overflow to additional sheets. The default is roughly a spreadsheet's column limit.
    """
    columns = build_matrix_columns(lines, item, exclusions)
    write_sheets(
        render_matrix_sheets(columns, sheet_width),
        f"{out_dir}/Price_Matrix",
        "sale_date",
    )
    return build_matrix_cells(columns)
