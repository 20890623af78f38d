"""Streaming jobs where newer input supersedes older input: sale line corrections and redelivered till files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import period_number
from pricetrail.functions.parsing import HEADERS, parse_day
from pricetrail.operators.updates import get_latest_updates
from pricetrail.sinks.stored_tables import PartitionedTable
from pricetrail.sources.deliveries import parse_delivery_text
from pricetrail.sources.tables import SALE_FIELDS, TEXT_FIELDS
from pricetrail.streaming.job import StreamJob

_RANGE_BITS = 27
_UNDATED_PARTITIONS = 16


class LineUpdateStream(StreamJob):
    """Maintain the latest state and distinct update count of each line in the update feed.

    Updates are deduplicated against a log of processed IDs. Streaming `dropDuplicates` would do the same, but it
    shuffles every copy of an update to one task. A batch reads the log only between its minimum and maximum update ID,
    and the state table merges the new states with the stored ones. Both tables are range-partitioned by ID.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        by_update, by_line = (
            F.shiftright(name, _RANGE_BITS) for name in ("update_id", "line_id")
        )
        self._seen = PartitionedTable(
            spark, f"{folder}/updates", "update_id bigint", ["update_id"], by_update
        )
        schema = f"line_id bigint, update_id bigint, update_count bigint, voided boolean, {SALE_FIELDS}"
        self._states = PartitionedTable(
            spark,
            f"{folder}/line_states",
            schema,
            ["line_id"],
            by_line,
            latest_by="update_id",
            summed=["update_count"],
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.agg(F.min("update_id"), F.max("update_id")).first()
        if min_id is None:
            return
        partitions = range(min_id >> _RANGE_BITS, (max_id >> _RANGE_BITS) + 1)
        seen_ids = self._seen.read(partitions.__contains__, before=batch_id).filter(
            F.col("update_id").between(min_id, max_id)
        )
        new_updates = materialize(
            batch_df.distinct().join(seen_ids, "update_id", "left_anti")
        )
        self._seen.upsert(new_updates, batch_id)
        self._states.upsert(get_latest_updates(new_updates), batch_id)

    def result(self) -> DataFrame:
        return self._states.read()


class DeliveryStream(StreamJob):
    """Maintain a master table of text records from incoming till files, keeping the latest delivery per file name.

    Files are partitioned by the period of the date in their name, or by a hash of the name if it has no date. A batch
    reads delivery metadata only from its own partitions, and stored records only from those where it replaces a file.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        file_date = parse_day(
            F.regexp_substr("file_name", F.lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
        )
        by_name = F.coalesce(
            period_number(file_date),
            F.pmod(F.hash("file_name"), F.lit(_UNDATED_PARTITIONS)),
        )
        delivery_schema = "file_name string, received_at timestamp_ntz, file_id bigint"
        record_schema = (
            f"file_name string, record_no bigint, file_id bigint, {TEXT_FIELDS}"
        )
        self._deliveries = PartitionedTable(
            spark, f"{folder}/deliveries", delivery_schema, ["file_name"], by_name
        )
        self._records = PartitionedTable(
            spark,
            f"{folder}/records",
            record_schema,
            ["file_name", "record_no"],
            by_name,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(
            *self._deliveries.columns, F.lit(True).alias("is_new")
        )
        existing_df = self._deliveries.read(
            self._deliveries.partitions_of(incoming_df).__contains__, before=batch_id
        )
        grouped_by_name = incoming_df.unionByName(
            existing_df.withColumn("is_new", F.lit(False))
        ).groupBy("file_name")
        latest = F.max(F.struct("received_at", "file_id", "is_new")).alias("latest")
        latest_df = grouped_by_name.agg(
            latest, F.bool_or(~F.col("is_new")).alias("replaces")
        )
        new_deliveries = materialize(
            latest_df.select("file_name", "replaces", "latest.*").filter("is_new")
        )

        records = parse_delivery_text(
            batch_df.join(new_deliveries.select("file_id"), "file_id", "left_semi")
        )
        redelivered_files = new_deliveries.filter("replaces").select("file_name")
        stale_records = None
        if partitions := self._records.partitions_of(redelivered_files):
            stored_records = self._records.read(
                partitions.__contains__, before=batch_id
            )
            stale_records = lookup_join(
                stored_records, redelivered_files, ["file_name"], "left_semi"
            )
        self._records.upsert(records, batch_id, instead_of=stale_records)
        self._deliveries.upsert(new_deliveries, batch_id)

    def result(self) -> DataFrame:
        return self._records.read()
