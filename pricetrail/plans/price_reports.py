"""Report job: write a price report per item, an item list and a combined history as CSV.

Each output is overwritten in full or per report, so reruns are idempotent, even after an interrupted run.
"""

from __future__ import annotations

import logging
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.concurrency import run_concurrently
from pricetrail.distributed.files import glob_exists, escape_glob
from pricetrail.distributed.joins import LookupTable, lookup_join, with_group_aggregates
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.names import report_name, slug
from pricetrail.functions.sales import BOTTLE, SERVINGS
from pricetrail.operators.catalog import get_distinct_items, number_items
from pricetrail.operators.history import (
    HISTORY_COLUMNS,
    price_history,
    build_price_intervals,
    with_report_columns,
)
from pricetrail.operators.period import origin_date
from pricetrail.operators.selection import filter_by_tag
from pricetrail.operators.stored_reports import (
    with_version_numbers,
    filter_reports_by_type,
)
from pricetrail.sinks.csv_reports import (
    CSV_DIALECT,
    HISTORY_HEADERS,
    count_report_rows,
    read_price_reports,
    require_encodable_names,
    write_item_list,
    write_item_reports,
    write_ordered_csv,
)
from pricetrail.sources.master_csv import MasterFile, read_tagged_sales

_log = logging.getLogger(__name__)

_INDEX_HEADERS = {"report": "Report", "item": "Item", "owns_file": "KeepsReport"}


@dataclass(frozen=True)
class ReportFolder:
    """Output paths for one tag within an output folder. Paths never collide across tags."""

    out_dir: str
    tag: str = BOTTLE

    @property
    def reports(self) -> str:
        """Path to the per-item reports."""
        return self._output("Reports")

    @property
    def item_list(self) -> str:
        """Path to the item list, ordered by first appearance."""
        return self._output("Items")

    @property
    def combined_history(self) -> str:
        """Path to the combined price history of all items."""
        return self._output("Combined_Price_History")

    @property
    def index(self) -> str:
        """Path to the index of every item ever published here, with its report name and whether it still owns that file."""
        return self._output("Report_Index")

    @property
    def name_clashes(self) -> str:
        """Path to the index rows with colliding report names."""
        return self._output("Name_Clashes")

    def _output(self, name: str) -> str:
        # Percent-encode a leading dot or underscore, because Spark skips such folders as hidden.
        escaped_name = re.sub(
            r"^[._]",
            lambda match: f"%{ord(match[0]):X}",
            f"{quote(self.tag, safe='')}_{name}",
        )
        return f"{self.out_dir}/{escaped_name}"


def publish_price_reports(
    spark: SparkSession, source: str | MasterFile, out_dir: str, tag: str = BOTTLE
) -> DataFrame:
    """Run the full report job on a master CSV and return the published history.

    The source is validated before anything is written. Reports are named as in `publish_reports`; the combined history
    always includes every item.
    """
    sales, origin = read_tagged_sales(spark, source, tag)
    folder = ReportFolder(out_dir, tag)
    items, history = run_concurrently(
        spark,
        lambda: LookupTable(get_distinct_items(sales), ["item"]),
        lambda: materialize(
            with_report_columns(build_price_intervals(sales, origin), tag).select(
                *HISTORY_COLUMNS
            )
        ),
    )
    require_encodable_names(items.table, report_name("item"), out_dir)
    run_concurrently(
        spark,
        lambda: publish_reports(history, items.table, folder),
        lambda: _write_combined(items.join(history), folder),
        lambda: write_item_list(items.table, folder.item_list),
    )
    return history


def publish_reports(
    history: DataFrame, items: DataFrame, folder: ReportFolder
) -> DataFrame:
    """Upsert one report per item into a folder, and update its index and list of name collisions.

    Reports are named by slug. When slugs collide, incoming items take precedence over existing ones, and among
    incoming items the highest `first_line_id` takes precedence. Only new or changed reports are written.

    Args:
        history: The price versions of the incoming items.
        items: The incoming items, as returned by `get_distinct_items`.
        folder: The destination folder.

    Returns:
        One row per incoming or existing `item`: its `report` name, whether that report already `existed`, whether the
        item is incoming (`is_new`) and owns the report (`owns_file`), and its previous row count (`old_rows`).
    """
    spark = history.sparkSession
    require_encodable_names(items, report_name("item"), folder.out_dir)
    all_items = items.withColumn("old_rows", F.lit(None).cast("long"))
    unchanged_items = None
    if glob_exists(spark, escape_glob(folder.reports)):
        existing_digests = materialize(
            _compute_item_digests(read_price_reports(spark, folder.reports))
        )
        all_items = items.join(
            existing_digests.select("item", F.col("rows").alias("old_rows")),
            "item",
            "full",
        )
        unchanged_items = existing_digests.join(
            _compute_item_digests(history), existing_digests.columns, "left_semi"
        )
    if glob_exists(spark, escape_glob(folder.index)):
        all_items = all_items.join(_read_indexed_items(spark, folder), "item", "full")

    is_new = F.col("first_line_id").isNotNull()
    has_report = F.col("old_rows").isNotNull()
    candidates = all_items.withColumns(
        {
            "report": report_name("item"),
            "claim": F.struct("first_line_id", has_report, "item"),
        }
    )
    report_aggs = {
        "best": F.max("claim"),
        "existed": F.bool_or(has_report),
        "sharing_items": F.count("*"),
    }
    owns_file = (is_new | has_report) & (F.col("item") == F.col("best.item"))
    index = with_group_aggregates(candidates, ["report"], **report_aggs).withColumns(
        {"is_new": is_new, "owns_file": owns_file}
    )
    items_to_write = index.filter("is_new AND owns_file").select("item")
    items_to_write = (
        items_to_write
        if unchanged_items is None
        else items_to_write.join(unchanged_items, "item", "left_anti")
    )

    def write_changed_reports() -> None:
        rows = lookup_join(history, items_to_write, ["item"], "left_semi")
        write_item_reports(
            rows, folder.reports, report_name("item"), HISTORY_HEADERS, keep_others=True
        )

    def log_outcome() -> None:
        published_count, displaced_count = (
            index.filter("is_new")
            .agg(F.count("*"), F.count_if(~F.col("owns_file")))
            .first()
        )
        _log.info(
            "Publishing the reports of %d items to %s", published_count, folder.reports
        )
        if displaced_count:
            _log.warning(
                "%d items lose their report to a namesake; see %s",
                displaced_count,
                folder.name_clashes,
            )

    write_index = partial(
        write_ordered_csv, order=["report", "claim"], headers=_INDEX_HEADERS
    )
    write_collisions = partial(
        write_index, index.filter(F.col("sharing_items") > 1), folder.name_clashes
    )
    run_concurrently(
        spark,
        write_changed_reports,
        partial(write_index, index, folder.index),
        write_collisions,
        log_outcome,
    )
    return index.select(
        "item",
        "report",
        "existed",
        "is_new",
        "owns_file",
        F.zeroifnull("old_rows").alias("old_rows"),
    )


def publish_stored_reports(reports: DataFrame, folder: ReportFolder) -> None:
    """Write the reports and item list for the folder's tag from a table with the `past_reports` schema."""
    tag_reports = filter_reports_by_type(reports, folder.tag)
    items = get_distinct_items(tag_reports.withColumnRenamed("row_id", "line_id"))
    run_concurrently(
        reports.sparkSession,
        lambda: publish_reports(with_version_numbers(tag_reports), items, folder),
        lambda: write_item_list(items, folder.item_list),
    )


def publish_item_list(lines: DataFrame, out_dir: str, tag: str = BOTTLE) -> DataFrame:
    """Write only the item list for a tag, and return the numbered items."""
    items = materialize(get_distinct_items(filter_by_tag(lines, tag)))
    write_item_list(items, ReportFolder(out_dir, tag).item_list)
    return number_items(items)


def publish_tag_histories(
    lines: DataFrame, out_dir: str, tags: Sequence[str] = SERVINGS
) -> DataFrame:
    """Write an item list and a combined history for each tag, and return the union of the histories.

    The lines are sorted only once. An item that matches multiple tags appears in full under each.
    """
    spark = lines.sparkSession
    tagged_lines = lines.filter(
        reduce(operator.or_, (F.col("item").contains(tag) for tag in tags))
    )
    items, intervals = run_concurrently(
        spark,
        lambda: LookupTable(get_distinct_items(tagged_lines), ["item"]),
        lambda: materialize(build_price_intervals(tagged_lines, origin_date(lines))),
    )
    histories = {
        tag: with_report_columns(filter_by_tag(intervals, tag), tag).select(
            *HISTORY_COLUMNS
        )
        for tag in tags
    }
    write_tasks = []
    for tag, history in histories.items():
        folder = ReportFolder(out_dir, tag)
        write_tasks.append(partial(_write_combined, items.join(history), folder))
        write_tasks.append(
            partial(write_item_list, filter_by_tag(items.table, tag), folder.item_list)
        )
    run_concurrently(spark, *write_tasks)
    return reduce(DataFrame.unionByName, histories.values())


def republish_reports(lines: DataFrame, folder: ReportFolder) -> DataFrame:
    """Publish reports into an existing report folder, and return the outcome for each incoming or existing item.

    `outcome` is 'overwritten' if another item with the same slug owns the report, 'kept' if the item no longer has any
    lines, and otherwise 'replaced' or 'added'. `old_rows` and `report_rows` are the item's row counts in the folder
    before and after publishing.
    """
    spark = lines.sparkSession
    history, items = run_concurrently(
        spark,
        lambda: materialize(price_history(lines, folder.tag)),
        lambda: materialize(get_distinct_items(filter_by_tag(lines, folder.tag))),
    )
    index = publish_reports(history, items, folder)
    outcome = (
        F.when(F.isnull("report_rows"), "overwritten")
        .when(~F.col("is_new"), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("added")
    )
    return index.join(count_report_rows(spark, folder.reports), "item", "left").select(
        "item",
        F.concat(slug("item"), F.lit(".csv")).alias("file_name"),
        outcome.alias("outcome"),
        "old_rows",
        F.zeroifnull("report_rows").alias("report_rows"),
    )


def _write_combined(history: DataFrame, folder: ReportFolder) -> None:
    write_ordered_csv(
        history,
        folder.combined_history,
        ["first_line_id", "version_no"],
        HISTORY_HEADERS,
    )


def _compute_item_digests(history: DataFrame) -> DataFrame:
    """Return each item's row count (`rows`) and content hash (`digest`)."""
    digest = F.bit_xor(F.xxhash64(F.to_json(F.struct("version_no", *HISTORY_HEADERS))))
    return history.groupBy("item").agg(
        F.count("*").alias("rows"), digest.alias("digest")
    )


def _read_indexed_items(spark: SparkSession, folder: ReportFolder) -> DataFrame:
    schema = ", ".join(f"{header} string" for header in _INDEX_HEADERS.values())
    index = spark.read.options(**CSV_DIALECT, multiLine=True).csv(
        escape_glob(folder.index), schema
    )
    return index.select(F.coalesce("Item", F.lit("")).alias("item"))
