"""Parquet tables with atomic, idempotent updates for batch and streaming jobs.

Each update is one Spark write to a new, numbered subfolder and is committed once its success marker exists. An
interrupted write therefore leaves the table unchanged, and replaying the last update is a no-op. Files are never
modified or deleted, so concurrent reads are safe. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetrail.distributed.files import (
    list_completed_dirs,
    escape_glob,
    list_partition_values,
)
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.literals import typed_literal, empty_dataframe
from pricetrail.functions.windows import whole

_FULL = "full"
_CHANGES = "changes"
_SEGMENT = "piece"


class _Update(NamedTuple):
    number: int
    kind: str
    path: str


class _Segment(NamedTuple):
    level: int
    path: str


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._finished: list[str] | None = None

    def exists(self, before: int | None = None) -> bool:
        """Return whether any update is committed, considering only those numbered below `before` if given."""
        return bool(self._updates(before))

    def _updates(self, before: int | None = None) -> list[_Update]:
        updates = []
        for name in self._finished or list_completed_dirs(self._spark, self._path):
            number, kind, _ = name.split("-")
            if before is None or int(number) < before:
                updates.append(_Update(int(number), kind, f"{self._path}/{name}"))
        return updates

    def _next_number(self) -> int:
        return max((update.number for update in self._updates()), default=-1) + 1

    def _is_repeat(self, number: int) -> bool:
        latest = self._next_number() - 1
        if number < latest:
            raise ValueError(
                f"{self._path} is at update {latest}, past {number}; was a stream's checkpoint lost?"
            )
        return number == latest

    def _write(self, df: DataFrame, number: int, kind: str) -> None:
        """Commit an update and cache the list of committed updates, which is safe because there is only one writer."""
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        committed_dirs, self._finished = (
            self._finished or list_completed_dirs(self._spark, self._path),
            None,
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self._path}/{name}",
            partitionBy=_SEGMENT if _SEGMENT in df.columns else None,
        )
        self._finished = [*committed_dirs, name]

    def _scan(self, updates: Sequence[_Update | _Segment], schema: str) -> DataFrame:
        if not updates:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(escape_glob(update.path) for update in updates))


class AppendTable(_StoredTable):
    """An append-only table."""

    def append(self, df: DataFrame, number: int) -> None:
        """Append `df` as update `number`, unless that update is already committed. Update numbers must increase."""
        if not self._is_repeat(number):
            self._write(df.select(*self.columns), number, _CHANGES)

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the rows of updates from `since` (inclusive) to `before` (exclusive). Defaults to all updates."""
        return self._scan(
            [update for update in self._updates(before) if update.number >= since],
            self._schema,
        )


class KeyedTable(_StoredTable):
    """A merge-on-read table with unique, non-null keys. An upsert writes only the changed rows.

    After `compact_after` upserts, the next one compacts the table into a full snapshot sorted by key. This limits the
    number of deltas a reader must merge and enables data skipping for filters on the first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._compact_after = compact_after

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before update `before`."""
        live_updates = self._live_updates(before)
        base_df = self._scan(live_updates[:1], self._schema)
        if len(live_updates) <= 1:
            return base_df
        changes = self._scan(
            live_updates[1:], f"{self._schema}, _deleted boolean, _update bigint"
        )
        if len(live_updates) > 2:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self._keys).orderBy(F.desc("_update"))
            )
            changes = changes.withColumn("_age", recency_rank).filter(
                F.col("_age") == 1
            )
        return self._overlay(base_df, changes)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._write(df.select(*self.columns), self._next_number(), _FULL)

    def upsert(
        self,
        df: DataFrame,
        instead_of: DataFrame | None = None,
        number: int | None = None,
    ) -> None:
        """Atomically upsert `df` by key.

        Args:
            df: The rows to insert or update.
            instead_of: Existing rows that `df` replaces as a set. Only the differences, if any, are written.
            number: The update number, such as a streaming batch ID. Replaying the last update is a no-op.
        """
        if number is None:
            number = self._next_number()
        elif self._is_repeat(number):
            return
        live_updates = self._live_updates()
        if not live_updates:
            self._write(df.select(*self.columns), number, _FULL)
            return
        changes = df.select(*self.columns, F.lit(False).alias("_deleted"))
        if instead_of is not None:
            changes = materialize(self._differences(instead_of, changes))
            if changes.isEmpty():
                return
        if len(live_updates) > self._compact_after:
            self._write(
                self._overlay(self.read(), changes).sortWithinPartitions(*self._keys),
                number,
                _FULL,
            )
        else:
            self._write(
                changes.withColumn("_update", F.lit(number).cast("long")),
                number,
                _CHANGES,
            )

    def obsolete_folders(self) -> list[str]:
        """List folders no longer needed for reads or to replay the last update. Deleting them is up to the caller."""
        retained = self._live_updates(before=self._next_number() - 1)
        return (
            [update.path for update in self._updates(before=retained[0].number)]
            if retained
            else []
        )

    def _live_updates(self, before: int | None = None) -> list[_Update]:
        """Return the latest full snapshot and the deltas written after it."""
        updates = self._updates(before)
        return updates[
            max(
                (i for i, update in enumerate(updates) if update.kind == _FULL),
                default=0,
            ) :
        ]

    def _differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in self.columns if name not in self._keys))
        joined_df = new_df.join(
            old_df.select(*self._keys, values.alias("_old")), self._keys, "full"
        )
        is_deleted = F.col("_deleted").isNull()
        changed_df = joined_df.filter(is_deleted | ~values.eqNullSafe(F.col("_old")))
        return changed_df.select(*self.columns, is_deleted.alias("_deleted"))

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged_df.select(*self.columns).unionByName(
            changes.filter(~F.col("_deleted")).select(*self.columns)
        )


class PartitionedTable(_StoredTable):
    """A keyed table with integer partitions, so a micro-batch reads and writes only the partitions it affects.

    An upsert adds a segment to each affected partition. Every `fan_in` segments at one level are compacted into one at
    the next, which limits write amplification. If the upsert also deletes rows, compaction covers the whole partition
    to purge them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        by: Column,
        latest_by: str = "_update",
        summed: Sequence[str] = (),
        fan_in: int = 6,
    ) -> None:
        """Initialize the table. The partition expression `by` must be a non-null integer derived only from `keys`.

        Rows are deduplicated by key, keeping the one with the highest `latest_by` (by default, the last written). The
        `summed` columns are summed across all rows with that key.
        """
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._by = by
        self._latest_by = latest_by
        self._summed = summed
        self._fan_in = fan_in
        self._piece_schema = f"{schema}, _deleted boolean, _update bigint"
        self._piece_names: dict[str, list[str]] = {}

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in `df`."""
        return {partition for (partition,) in df.select(self._by).distinct().collect()}

    def read(
        self,
        predicate: Callable[[int], bool] = lambda _: True,
        before: int | None = None,
    ) -> DataFrame:
        """Read the partitions matching `predicate`, in their current state or as they were before update `before`."""
        selected = [
            segments
            for partition, segments in self._live_pieces(before).items()
            if predicate(partition)
        ]
        df = self._scan(
            [segment for segments in selected for segment in segments],
            self._piece_schema,
        )
        if any(len(segments) > 1 for segments in selected):
            df = self._one_per_key(df)
        return df.filter(~F.col("_deleted")).select(*self.columns)

    def upsert(
        self, df: DataFrame, number: int, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key and delete keys found only in `instead_of`, unless update `number` is committed."""
        if self._is_repeat(number):
            return
        changes = df.select(*self.columns, F.lit(False).alias("_deleted"))
        key = F.struct(*self._keys)
        if instead_of is not None:
            changes = materialize(changes)
            deleted_df = instead_of.join(
                changes.select(key.alias("_kept")), key == F.col("_kept"), "left_anti"
            )
            changes = changes.unionByName(
                deleted_df.select(*self.columns, F.lit(True).alias("_deleted"))
            )
        changes = changes.withColumn("_update", F.lit(number).cast("long"))
        changes, levels = self._with_due_pieces(changes, wholly=instead_of is not None)
        level = F.zeroifnull(
            F.try_element_at(
                typed_literal(levels, "map<string, int>"), self._by.cast("string")
            )
        )
        output_df = changes.withColumn(_SEGMENT, F.concat_ws("_", self._by, level))
        self._write(output_df.hint("rebalance", _SEGMENT), number, _CHANGES)

    def _with_due_pieces(
        self, changes: DataFrame, wholly: bool
    ) -> tuple[DataFrame, dict[int, int]]:
        """Return `changes` merged with the segments due for compaction, and each compacted partition's new level."""
        live_segments, levels = self._live_pieces(), {}
        for partition, segments in live_segments.items():
            level_counts = Counter(segment.level for segment in segments)
            if target_level := next(
                level for level in count() if level_counts[level] < self._fan_in - 1
            ):
                levels[partition] = max(level_counts) + 1 if wholly else target_level
        if not levels:
            return changes, levels
        changes = materialize(changes)
        levels = {
            partition: levels[partition]
            for partition in levels.keys() & self.partitions_of(changes)
        }
        to_compact = [
            s
            for partition, level in levels.items()
            for s in live_segments[partition]
            if s.level < level
        ]
        old_df = self._one_per_key(self._scan(to_compact, self._piece_schema))
        return (
            self._one_per_key(
                changes.unionByName(
                    old_df.filter(~F.col("_deleted")) if wholly else old_df
                )
            ),
            levels,
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self._keys).orderBy(F.desc(self._latest_by))
        totals = {name: F.sum(name).over(whole(key_window)) for name in self._summed}
        return (
            df.withColumns({"_age": F.row_number().over(key_window), **totals})
            .filter("_age = 1")
            .drop("_age")
        )

    def _live_pieces(self, before: int | None = None) -> dict[int, list[_Segment]]:
        """Return each partition's segments that have not been compacted into a later, higher-level segment."""
        live_segments: dict[int, list[_Segment]] = {}
        for update in self._updates(before):
            if update.path not in self._piece_names:
                self._piece_names[update.path] = list_partition_values(
                    self._spark, update.path
                )
            for name in self._piece_names[update.path]:
                partition, level = map(int, name.split("_"))
                retained = [
                    segment
                    for segment in live_segments.get(partition, [])
                    if segment.level >= level
                ]
                live_segments[partition] = [
                    *retained,
                    _Segment(level, f"{update.path}/{_SEGMENT}={name}"),
                ]
        return live_segments
