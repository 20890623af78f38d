"""Stored price histories that are updated incrementally, without a full rebuild."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.joins import LookupTable, lookup_join
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import period_number, sale_date
from pricetrail.functions.sales import BOTTLE, OPEN_END_DATE, sale_order
from pricetrail.operators.history import (
    HISTORY_COLUMNS,
    extend_price_intervals,
    build_price_intervals,
    with_report_columns,
)
from pricetrail.operators.period import origin_date
from pricetrail.operators.selection import filter_complete_sales, filter_by_tag
from pricetrail.operators.stored_reports import (
    with_version_numbers,
    filter_reports_by_type,
)
from pricetrail.operators.updates import get_affected_items, apply_line_updates
from pricetrail.sinks.stored_tables import KeyedTable, PartitionedTable

_KEYS = ["item", "version_no"]
_SALE_SCHEMA = "line_id bigint, item string, sold_at timestamp_ntz, price double"
_SCHEMA = (
    "item string, version_no bigint, price double, unit_cost int, valid_from date, valid_to date, item_type string, "
    "line_id bigint, sold_at timestamp_ntz"
)


class StoredHistory:
    """Price history for one tag's items. Each version records its first sale line, so processing can resume from there."""

    def __init__(self, spark: SparkSession, path: str, tag: str = BOTTLE) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS)
        self._tag = tag

    def read(self) -> DataFrame:
        """Return the current history."""
        return self._table.read().select(*HISTORY_COLUMNS)

    def create_from_lines(self, lines: DataFrame) -> None:
        """Create the history table from master table lines if it does not exist."""
        if not self._table.exists():
            intervals = build_price_intervals(
                filter_by_tag(lines, self._tag), origin_date(lines)
            )
            self._table.replace(with_report_columns(intervals, self._tag))

    def create_from_reports(self, reports: DataFrame) -> None:
        """Create the history table from published reports if it does not exist. Errors in the reports are preserved."""
        if not self._table.exists():
            null_line_cols = {
                "line_id": F.lit(None).cast("long"),
                "sold_at": F.lit(None).cast("timestamp_ntz"),
            }
            self._table.replace(
                with_version_numbers(
                    filter_reports_by_type(reports, self._tag)
                ).withColumns(null_line_cols)
            )

    def refresh(self, lines: DataFrame, latest_updates: DataFrame) -> None:
        """Apply master table updates to the history by rebuilding only the affected items.

        Args:
            lines: The master table before the updates.
            latest_updates: The output of `get_latest_updates`. It is read multiple times.
        """
        current_lines = apply_line_updates(lines, latest_updates)
        origin = origin_date(current_lines)
        affected_items = LookupTable(
            filter_by_tag(get_affected_items(lines, latest_updates), self._tag),
            ["item"],
        )
        rebuilt_intervals = build_price_intervals(
            affected_items.join(filter_by_tag(current_lines, self._tag), "left_semi"),
            origin,
        )
        stored_versions = self._table.read()
        misdated_versions = affected_items.join(
            _find_misdated_first_versions(stored_versions, origin), "left_anti"
        )
        upserts = with_report_columns(rebuilt_intervals, self._tag).unionByName(
            misdated_versions
        )
        self._table.upsert(
            _with_origin_date(upserts, origin),
            instead_of=affected_items.join(stored_versions, "left_semi"),
        )

    def extend(self, lines: DataFrame, origin: date | None) -> None:
        """Extend the history with the complete sales of a later period; new items start at `origin`.

        The first line of an item's latest version is its high-water mark. Lines at or before it are skipped, so
        merging a period is idempotent.
        """
        latest_versions = materialize(_get_latest_versions(self._table.read()))
        high_water_marks = latest_versions.filter(F.col("line_id").isNotNull()).select(
            "item", _place().alias("reached")
        )
        sales = lookup_join(
            filter_complete_sales(filter_by_tag(lines, self._tag)),
            high_water_marks,
            ["item"],
            "left",
        )
        new_sales = sales.filter(F.coalesce(_place() > F.col("reached"), F.lit(True)))
        self._table.upsert(
            with_report_columns(
                extend_price_intervals(latest_versions, new_sales, origin), self._tag
            )
        )


class IncrementalHistory:
    """Price history for one tag's items, updated incrementally with support for late-arriving lines.

    Versions are partitioned by the period of `valid_to`. A line can only affect versions that end at or after its sale
    time, so an update prunes the partitions before its earliest line.
    """

    def __init__(self, spark: SparkSession, folder: str, tag: str = BOTTLE) -> None:
        self._tag = tag
        sale_period = period_number(F.coalesce(sale_date(), F.lit(date.max)))
        self._lines = PartitionedTable(
            spark, f"{folder}/lines", _SALE_SCHEMA, ["sold_at", "line_id"], sale_period
        )
        valid_to_period = period_number("valid_to")
        self._table = PartitionedTable(
            spark, f"{folder}/history", _SCHEMA, [*_KEYS, "valid_to"], valid_to_period
        )

    def read(self) -> DataFrame:
        """Return the current history."""
        return self._table.read().select(*HISTORY_COLUMNS)

    def absorb(
        self, lines: DataFrame, origin: date | None, origin_changed: bool, batch_id: int
    ) -> None:
        """Merge a batch of new lines, recomputing each item only from its earliest new line onwards.

        Adding lines never reduces an item's version count, so the upserted rows replace every stale version.

        Args:
            lines: The new lines.
            origin: The date of the earliest line so far, regardless of tag.
            origin_changed: Whether the new lines changed `origin`, the start date of every item's first version.
            batch_id: A monotonically increasing batch ID; replaying a batch is idempotent.
        """
        new_lines = filter_by_tag(lines, self._tag)
        self._lines.upsert(new_lines, batch_id)
        if not self._table.exists(before=batch_id):
            self._table.upsert(
                with_report_columns(
                    build_price_intervals(new_lines, origin), self._tag
                ),
                batch_id,
            )
            return
        start_positions = LookupTable(
            new_lines.groupBy("item").agg(F.min(_place()).alias("since")), ["item"]
        )
        cutoff_date = min(
            origin_date(new_lines) or OPEN_END_DATE, OPEN_END_DATE
        ) - timedelta(days=1)
        stored_lines = self._lines.read(
            lambda period: period >= period_number(cutoff_date)
        )
        # Undated lines have their own partition, so this filter can skip the older files of the first period.
        recent_lines = stored_lines.filter(
            F.isnull("sold_at")
            | (F.col("sold_at") >= F.lit(cutoff_date).cast("timestamp_ntz"))
        )
        stored_versions = self._table.read(
            lambda period: origin_changed or period >= period_number(cutoff_date),
            before=batch_id,
        )
        stored_versions = materialize(
            stored_versions
            if origin_changed
            else stored_versions.filter(F.col("valid_to") >= cutoff_date)
        )

        base_versions = _get_latest_versions(
            start_positions.join(stored_versions).filter(_place() < F.col("since"))
        )
        lines_to_process = start_positions.join(recent_lines).filter(
            _place() >= F.col("since")
        )
        upserts = materialize(
            with_report_columns(
                extend_price_intervals(base_versions, lines_to_process, origin),
                self._tag,
            )
        )
        if origin_changed:
            upserts = upserts.unionByName(
                _find_misdated_first_versions(stored_versions, origin).join(
                    upserts, _KEYS, "left_anti"
                )
            )
        stale_versions = stored_versions.join(
            upserts.select(*_KEYS), _KEYS, "left_semi"
        )
        self._table.upsert(
            _with_origin_date(upserts, origin), batch_id, instead_of=stale_versions
        )


def _place() -> Column:
    return F.struct(*sale_order())


def _get_latest_versions(history: DataFrame) -> DataFrame:
    version = F.struct("version_no", "price", "valid_from", "line_id", "sold_at")
    return (
        history.groupBy("item")
        .agg(F.max(version).alias("last"))
        .select("item", "last.*")
    )


def _find_misdated_first_versions(history: DataFrame, origin: date | None) -> DataFrame:
    return history.filter(
        (F.col("version_no") == 1) & ~F.col("valid_from").eqNullSafe(origin)
    )


def _with_origin_date(history: DataFrame, origin: date | None) -> DataFrame:
    return history.withColumn(
        "valid_from",
        F.when(F.col("version_no") == 1, origin).otherwise(F.col("valid_from")),
    )
