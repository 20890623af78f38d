"""Tests for the outputs of the ingestion and master table jobs."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pricetrail.plans.ingest import load_export, validate_deliveries
from pricetrail.plans.master import rewrite_in_time_order, split_excluded_lines
from pricetrail.sources.tables import read_lines, read_table
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.made_up_tables import make_dataframe


def test_malformed_lines_are_loaded_and_quarantined_idempotently(spark, tmp_path):
    # The second line is deliberately malformed.
    valid = (1, "NA", "", "Tea", "2", "7.0", None)
    malformed = (2, "noon", "2024-01-01", "Tea", "4,50", "7", "Cash")
    raw = make_dataframe(spark, "till_export", [valid, malformed])

    load_export(raw, str(tmp_path))
    parsed = load_export(raw, str(tmp_path))

    assert_rows_equal(
        parsed.select("price", "table_no", "bad_fields"),
        [(2.0, 7, ""), (None, 7, "sold_at,price")],
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "quarantine"), [(*malformed, "sold_at,price")]
    )


def test_rejected_files_are_quarantined_and_valid_files_are_loaded(
    spark, awkward_dir, tmp_path
):
    deliveries = read_table(spark, awkward_dir, "export_files")

    results = validate_deliveries(deliveries, str(tmp_path))

    is_valid = F.col("verdict") == "ok"
    rejected = deliveries.join(
        results.filter(~is_valid).select("file_id", "verdict"), "file_id"
    )
    accepted = results.filter(is_valid & (F.col("record_count") > 0)).select(
        "file_id", "record_count"
    )
    assert results.select("verdict").distinct().count() == 5
    assert_rows_equal(
        pq.read_table(tmp_path / "rejected_files"), to_sorted_rows(rejected)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "accepted_lines")).groupBy("file_id").count(),
        to_sorted_rows(accepted),
    )


def test_rewritten_master_is_partitioned_by_month_and_sorted_by_time(
    spark, awkward_dir, tmp_path
):
    lines = read_lines(spark, awkward_dir)

    rewritten = rewrite_in_time_order(lines, str(tmp_path))

    sort_keys = []
    for file in sorted(tmp_path.glob("lines_by_time/*/*.parquet")):
        for line in pq.ParquetFile(file).read().to_pylist():
            month = f"{line['sold_at']:%Y-%m}" if line["sold_at"] else "undated"
            assert file.parent.name == f"sale_month={month}"
            sort_keys.append((line["sold_at"] or datetime.max, line["line_id"]))
    assert sort_keys == sorted(sort_keys)
    assert_rows_equal(rewritten.drop("time_no"), to_sorted_rows(lines))


def test_every_line_is_either_kept_or_excluded(spark, awkward_dir, tmp_path):
    lines = read_lines(spark, awkward_dir)

    split_excluded_lines(lines, str(tmp_path))

    lines_by_exclusion = {True: [], False: []}
    for line in to_sorted_rows(lines):
        lines_by_exclusion[line[5] in (100, 200) or line[6] == "Credit"].append(line)
    assert_rows_equal(pq.read_table(tmp_path / "kept_lines"), lines_by_exclusion[False])
    assert_rows_equal(
        pq.read_table(tmp_path / "excluded_lines").drop_columns("reason"),
        lines_by_exclusion[True],
    )
