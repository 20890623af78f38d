"""Jobs that maintain the typed master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.concurrency import run_concurrently
from pricetrail.distributed.file_order import (
    with_file_order_row_number,
    parquet_position_columns,
)
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import month_label, sale_date
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions
from pricetrail.operators.selection import replace_nan_with_null, regular
from pricetrail.operators.summaries import compute_exclusion_totals
from pricetrail.operators.updates import get_latest_updates
from pricetrail.plans.stored_history import StoredHistory
from pricetrail.sinks.parquet import write_table
from pricetrail.sinks.stored_tables import KeyedTable
from pricetrail.sources.tables import SCHEMAS


class MasterTable:
    """The stored sale lines, kept current by merging the update feed into them.

    Each line stores the ID of the update that last wrote or voided it, so merges are idempotent and independent of
    update order and batching.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark,
            path,
            f"{SCHEMAS['till_lines']}, update_id bigint, voided boolean",
            ["line_id"],
        )

    def create(self, lines: DataFrame) -> None:
        """Create the table from the initial lines if it does not exist."""
        if not self._table.exists():
            initial_metadata = {
                "update_id": F.lit(None).cast("long"),
                "voided": F.lit(False),
            }
            self._table.replace(
                replace_nan_with_null(lines).withColumns(initial_metadata)
            )

    def lines(self) -> DataFrame:
        """Return the current sale lines, excluding voided ones."""
        return self._table.read().filter(~F.col("voided")).drop("update_id", "voided")

    def merge(self, updates: DataFrame, history: StoredHistory | None = None) -> None:
        """Atomically apply upserts (puts) and soft deletes (voids), writing only the affected lines.

        If given, this table's `history` is refreshed first. If the job fails between the two steps, the updates remain
        pending, and the next run repeats both steps with the same result.
        """
        updated_lines = self._table.read().filter(F.col("update_id").isNotNull())
        applied_ids = updated_lines.select(
            "line_id", F.col("update_id").alias("merged_id")
        )
        is_newer = F.coalesce(F.col("update_id") > F.col("merged_id"), F.lit(True))
        pending = materialize(
            get_latest_updates(updates)
            .join(applied_ids, "line_id", "left")
            .filter(is_newer)
        )
        if pending.isEmpty():
            return
        if history is not None:
            history.refresh(self.lines(), pending)
        self._table.upsert(pending)


def rewrite_in_time_order(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write all lines to `lines_by_time`, sorted by sale time and partitioned by `sale_month`.

    Undated lines get their own partition. Returns the stored lines with `time_no`, a 1-based row number in file order.
    """
    lines_with_month = lines.withColumn(
        "sale_month", month_label(sale_date(), missing="undated")
    )
    stored_lines = write_table(
        lines_with_month.orderBy("sale_month", "sold_at", "line_id"),
        out_dir,
        "lines_by_time",
        ["sale_month"],
    )
    return with_file_order_row_number(
        stored_lines.select(*lines.columns, *parquet_position_columns()), "time_no"
    )


def split_excluded_lines(
    lines: DataFrame, out_dir: str, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Write `kept_lines` and `excluded_lines`, and return monthly totals of the written lines per exclusion reason."""
    lines_to_exclude = lines.filter(exclusions.matches()).withColumn(
        "reason", exclusions.reason()
    )
    regular_lines, excluded_lines = run_concurrently(
        lines.sparkSession,
        lambda: write_table(regular(lines, exclusions), out_dir, "kept_lines"),
        lambda: write_table(lines_to_exclude, out_dir, "excluded_lines"),
    )
    return compute_exclusion_totals(
        regular_lines.unionByName(excluded_lines.drop("reason")), exclusions
    )
