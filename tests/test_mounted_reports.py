"""Tests for writing reports to a mounted filesystem, using synthetic edge-case names."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricetrail.sinks.csv_reports import write_item_reports, write_ordered_csv
from tests.support.files import read_csv_rows


def test_small_reports_written_directly_by_tasks_match_csv_writer_bytes(
    spark, events, tmp_path
):
    texts = [" a, b ", 'c "d"', "e\nf", "", None, "#g\\", "\N{TEACUP WITHOUT HANDLE} "]
    df = spark.createDataFrame(
        list(enumerate(texts, 1)), "version_no int, item string"
    ).selectExpr(
        "*",
        "item AS note",
        "1e-7 * version_no AS price",
        "timestamp_ntz'2024-01-01 20:00:01' AS sold_at",
    )
    headers = {"item": "Item", "price": "Price, net", "sold_at": "Date", "note": "Note"}
    write_ordered_csv(
        df.limit(len(texts)), str(tmp_path / "plain"), ["version_no"], headers
    )

    with events.labelled("short-reports"):
        write_item_reports(
            df, str(tmp_path / "reports"), F.lit("all"), headers, keep_others=False
        )

    [report_file], [reference_file] = tmp_path.glob(
        "reports/report=all/*"
    ), tmp_path.glob("plain/*.csv")
    assert report_file.read_bytes() == reference_file.read_bytes()
    assert "MapInArrow" in events.steps("short-reports")


def test_overwriting_with_larger_or_smaller_report_leaves_no_stale_rows(
    spark, tmp_path
):
    output_dir = tmp_path / "reports"
    for row_count in (3, 9, 2):
        df = spark.range(1, row_count + 1).selectExpr(
            "id AS version_no", "explode(array('Tea', 'a/b')) AS item"
        )

        write_item_reports(
            df,
            str(output_dir),
            F.col("item"),
            {"version_no": "No"},
            keep_others=True,
            file_rows=4,
        )

        for name in ("Tea", "a%2Fb"):
            assert read_csv_rows(output_dir / f"report={name}") == [
                ["No"],
                *([str(i + 1)] for i in range(row_count)),
            ]
