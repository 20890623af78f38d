"""Tests for stored tables and the jobs that update the stored master table and price history."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pricetrail.operators.history import INTERVAL_COLUMNS
from pricetrail.operators.period import Calendar
from pricetrail.operators.updates import get_latest_updates
from pricetrail.plans.master import MasterTable
from pricetrail.plans.stored_history import StoredHistory
from pricetrail.sinks.stored_tables import AppendTable, KeyedTable, PartitionedTable
from pricetrail.sources.tables import read_lines, read_table
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.expectations import check_query
from tests.support.made_up_tables import make_dataframe, sale

SCHEMA = "key int, value string"


def test_upserts_and_deletes_across_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path / "table{1}"), SCHEMA, ["key"], compact_after=2),
        {},
    )
    for batch_id in range(5):
        previous = dict(expected)
        rows, deleted_keys = {batch_id: "new", 100: f"edit {batch_id}"}, [
            batch_id - 2,
            100,
        ]
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | rows

        superseded_df = table.read().filter(F.col("key").isin(deleted_keys))
        table.upsert(
            make_dataframe(spark, SCHEMA, list(rows.items())), instead_of=superseded_df
        )

        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=batch_id), previous.items())
    assert [
        int(Path(folder).name.split("-")[0]) for folder in table.obsolete_folders()
    ] == [0, 1, 2]


def test_partitioned_table_reads_and_compacts_only_relevant_partitions(spark, tmp_path):
    partition_expr = F.floor(F.col("key") / 10)
    table = PartitionedTable(
        spark, str(tmp_path / "table{1}"), SCHEMA, ["key"], partition_expr, fan_in=2
    )
    expected = {-5: "calm", 25: "to go"}
    table.upsert(make_dataframe(spark, SCHEMA, list(expected.items())), 0)
    unchanged_files = table.read(lambda partition: partition < 0).inputFiles()

    for batch_id in range(1, 6):
        previous, deleted_keys = expected, [batch_id - 2, 25]
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | {batch_id: "new", 0: str(batch_id)}
        updates_df = make_dataframe(
            spark, SCHEMA, [(batch_id, "new"), (0, str(batch_id))]
        )
        table.upsert(
            updates_df,
            batch_id,
            instead_of=table.read().filter(F.col("key").isin(0, *deleted_keys)),
        )

        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(before=5), previous.items())
    assert (
        table.read(lambda partition: partition < 0).inputFiles() == unchanged_files
        and len(unchanged_files) == 1
    )
    assert len(table.read(lambda partition: partition == 0).inputFiles()) <= 2


def test_tiered_compaction_does_not_double_count_rows(spark, tmp_path):
    schema = "key int, version int, hits bigint"
    versions = [3, 9, 1, 4, 2, 5, 0]
    table = PartitionedTable(
        spark, str(tmp_path), schema, ["key"], F.lit(0), "version", ["hits"], fan_in=2
    )

    for batch_id, version in enumerate(versions):
        table.upsert(make_dataframe(spark, schema, [(7, version, 1)]), batch_id)

        assert len(table.read().inputFiles()) == (batch_id + 1).bit_count()
    assert_rows_equal(table.read(), [(7, 9, len(versions))])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_dataframe(spark, SCHEMA, [(1, "kept")]))
    value = F.when(F.col("id") == 9, F.raise_error("power cut")).otherwise("lost")

    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(10).select(
                F.col("id").cast("int").alias("key"), value.alias("value")
            ),
            number=1,
        )

    assert_rows_equal(table.read(), [(1, "kept")])
    table.upsert(make_dataframe(spark, SCHEMA, [(2, "retried")]), number=1)
    assert_rows_equal(table.read(), [(1, "kept"), (2, "retried")])


def test_append_is_idempotent_and_rejects_older_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(make_dataframe(spark, SCHEMA, [(batch_id, "row")]), batch_id)

    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(make_dataframe(spark, SCHEMA, [(2, "row")]), 0)
    assert_rows_equal(table.read(), [(0, "row"), (1, "row")])


def test_out_of_order_and_replayed_updates_keep_master_and_history_correct(
    spark, awkward_dir, tmp_path
):
    updates = read_table(spark, awkward_dir, "till_updates")
    master = MasterTable(spark, str(tmp_path / "master"))
    history = StoredHistory(spark, str(tmp_path / "history"))
    master.create(read_lines(spark, awkward_dir))
    history.create_from_lines(master.lines())

    master.merge(updates.filter(F.col("update_id") >= 70), history)
    master.merge(updates.filter(F.col("update_id") < 70), history)
    files_before = set(tmp_path.rglob("*"))
    master.merge(updates, history)

    assert set(tmp_path.rglob("*")) == files_before
    check_query(
        "merge_till_updates", master.lines().toArrow(), connect_duckdb(awkward_dir)
    )
    check_query(
        "refresh_price_history", history.read().toArrow(), connect_duckdb(awkward_dir)
    )


def test_refresh_writes_only_affected_items_and_redated_first_versions(spark, tmp_path):
    voided_sale = sale(1, "2024-01-01", "Gone Btl", 1.0)
    unchanged_sale = sale(2, "2024-01-05", "Calm Btl", 2.0)
    lines = make_dataframe(
        spark,
        "till_lines",
        [voided_sale, unchanged_sale, sale(3, "2024-01-08", "Calm Btl", 3.0)],
    )
    void_updates = get_latest_updates(
        make_dataframe(spark, "till_updates", [(1, 1, "void", *[None] * 6)])
    )
    history = StoredHistory(spark, str(tmp_path))
    history.create_from_lines(lines)

    history.refresh(lines, void_updates)
    files_before = set(tmp_path.rglob("*"))
    history.refresh(lines, void_updates)

    assert set(tmp_path.rglob("*")) == files_before
    assert_rows_equal(
        history.read().select("price", "valid_from"),
        [(2.0, date(2024, 1, 5)), (3.0, date(2024, 1, 8))],
    )
    written_df = spark.read.parquet(str(max(tmp_path.iterdir())))
    assert_rows_equal(
        written_df.select("item", "version_no"), [("Gone Btl", 1), ("Calm Btl", 1)]
    )


def test_extending_history_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    reports = read_table(spark, awkward_dir, "past_reports")
    lines = read_lines(spark, awkward_dir)
    history = StoredHistory(spark, str(tmp_path))
    origin = Calendar.of(reports, "valid_from").first_day
    history.create_from_reports(reports)
    is_early = F.year("sold_at") < 2025

    for period_df in (lines.filter(is_early), lines.filter(~is_early), lines):
        history.extend(period_df, origin)

    check_query(
        "extend_past_reports",
        history.read().select(*INTERVAL_COLUMNS).toArrow(),
        connect_duckdb(awkward_dir),
    )
