"""Streaming jobs that track sales activity: daily top items and sittings per restaurant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import period_number, sale_date
from pricetrail.operators.period import Calendar
from pricetrail.operators.ranking import count_lines_by_item, get_top_n_per_group
from pricetrail.operators.sittings import (
    SESSION_GAP_MINUTES,
    merge_sittings,
    longest_pause,
    build_sitting_fragments,
)
from pricetrail.sinks.stored_tables import KeyedTable, PartitionedTable
from pricetrail.streaming.job import StreamJob


class DailyTopItemsStream(StreamJob):
    """Maintain the top-selling items per trading day. All counts are retained so an item can re-enter the top N."""

    def __init__(self, spark: SparkSession, folder: str, size: int = 50) -> None:
        super().__init__(spark, folder)
        self._size = size
        count_fields = "item string, line_count bigint"
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            f"day_date date, {count_fields}",
            ["day_date", "item"],
        )
        self._lists = KeyedTable(
            spark,
            f"{folder}/lists",
            f"day_date date, rank_no int, {count_fields}",
            ["day_date", "rank_no"],
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return count_lines_by_item(
            stream.filter(F.col("day_date").isNotNull()), "day_date"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, number=batch_id)
        # Collect the affected days as literals so predicate pushdown can skip all other days.
        days = [
            row.day_date for row in batch_df.select("day_date").distinct().collect()
        ]
        affected_counts = self._counts.read().filter(F.col("day_date").isin(days))
        self._lists.upsert(
            get_top_n_per_group(affected_counts, "day_date", self._size),
            number=batch_id,
        )

    def result(self) -> DataFrame:
        return self._lists.read()


class SittingStream(StreamJob):
    """Sessionize sale lines into sittings per table. A late line may extend a stored sitting or merge two of them.

    Sittings are partitioned by the period in which they end, so a batch reads back only as far as its earliest line.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pause_minutes: int = SESSION_GAP_MINUTES
    ) -> None:
        super().__init__(spark, folder)
        self._pause_minutes = pause_minutes
        schema = (
            "table_no int, started_at timestamp_ntz, ended_at timestamp_ntz, line_count bigint, credit_lines bigint, "
            "top_price double"
        )
        keys = ["table_no", "started_at", "ended_at"]
        partition_expr = period_number(sale_date("ended_at"))
        self._sittings = PartitionedTable(
            spark, f"{folder}/sittings", schema, keys, partition_expr
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        fragments = build_sitting_fragments(batch_df, self._pause_minutes)
        if not self._sittings.exists(before=batch_id):
            self._sittings.upsert(
                merge_sittings(fragments, self._pause_minutes), batch_id
            )
            return
        fragments = materialize(fragments)
        session_gap = longest_pause(self._pause_minutes)
        time_bounds = fragments.groupBy("table_no").agg(
            (F.min("started_at") - session_gap).alias("since"),
            (F.max("ended_at") + session_gap).alias("until"),
        )
        start_date = Calendar.of(time_bounds, sale_date("since")).first_day
        if start_date is None:
            return
        affected_sittings = materialize(
            self._sittings.read(
                lambda period: period >= period_number(start_date), before=batch_id
            )
            .filter(F.col("ended_at") >= F.lit(start_date).cast("timestamp_ntz"))
            .join(time_bounds, "table_no")
            .filter(
                (F.col("ended_at") >= F.col("since"))
                & (F.col("started_at") <= F.col("until"))
            )
            .drop("since", "until")
        )
        merged_sittings = merge_sittings(
            affected_sittings.unionByName(fragments), self._pause_minutes
        )
        self._sittings.upsert(merged_sittings, batch_id, instead_of=affected_sittings)

    def result(self) -> DataFrame:
        return self._sittings.read()
