"""Change log job: export each item's timestamped price changes, based on its regular sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.concurrency import run_concurrently
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.names import unique_report_name
from pricetrail.functions.parsing import HEADERS, parse_sale_columns
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions
from pricetrail.operators.history import build_change_log
from pricetrail.operators.selection import filter_by_items, regular, filter_by_tag
from pricetrail.sinks.csv_reports import (
    CHANGE_LOG_HEADERS,
    require_encodable_names,
    write_item_reports,
    write_ordered_csv,
)
from pricetrail.sources.master_csv import MasterFile, read_master_text, require_readable

LOGS_DIR = "Change_Logs"
INDEX_DIR = "Change_Log_Index"


def publish_change_logs(
    spark: SparkSession,
    source: str | MasterFile | DataFrame,
    items: str | Sequence[str] | DataFrame | None,
    out_dir: str,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Write one CSV log per item and an item-to-log index, overwriting previous output. Return the price changes.

    Args:
        spark: The Spark session.
        source: Typed sale lines, or a master CSV. For a CSV, the job fails if any trading day is malformed, or
            if any selected line has a malformed timestamp.
        items: The items to log; None for all bottles.
        out_dir: The output folder. It can be shared with the price reports, since the output names do not collide.
        exclusions: Rules for the lines to ignore when detecting price changes.
    """

    def filter_sales(lines: DataFrame) -> DataFrame:
        return regular(
            filter_by_tag(lines) if items is None else filter_by_items(lines, items),
            exclusions,
        )

    if isinstance(source, DataFrame):
        sales = filter_sales(source)
    else:
        raw_lines = read_master_text(
            spark, source, required=tuple(HEADERS.values()), check_days=True
        )
        sales = filter_sales(
            raw_lines.select(
                "line_no", *parse_sale_columns(), F.col("sold_at").alias("time_text")
            )
        )
        require_readable(sales.withColumn("sold_at", F.col("time_text")), "sold_at")
        sales = sales.withColumnRenamed("line_no", "line_id")

    changes = materialize(build_change_log(sales))
    report_name_col = unique_report_name("item")
    index = changes.filter(F.col("version_no") == 1).withColumn(
        "report", report_name_col
    )
    require_encodable_names(index, report_name_col, out_dir)
    logs = changes.withColumns(
        {"sold_at": F.col("sold_at").cast("string"), "change_in_price": F.lit("True")}
    )
    run_concurrently(
        spark,
        lambda: write_item_reports(
            logs,
            f"{out_dir}/{LOGS_DIR}",
            report_name_col,
            CHANGE_LOG_HEADERS,
            keep_others=False,
        ),
        lambda: write_ordered_csv(
            index,
            f"{out_dir}/{INDEX_DIR}",
            ["item"],
            {"item": "Item", "report": "Report"},
        ),
    )
    return changes.drop("version_no")
