"""Tests for loading report archives. All file contents are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import os

from pricetrail.plans.price_reports import publish_price_reports
from pricetrail.plans.report_archive import load_report_archive
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.files import read_csv_rows, write_master

HEADER = "Item,Price,cost,ValidFrom,ValidTo,Type\r\n"


def test_published_reports_load_without_duplicates_from_overlapping_paths(
    spark, tmp_path
):
    archive = str(tmp_path / "archive [1]")
    history = to_sorted_rows(
        publish_price_reports(spark, write_master(tmp_path), archive)
    )

    for folders in ([archive], [archive, f"{archive}/Btl_Reports"]):
        assert_rows_equal(
            load_report_archive(spark, folders, str(tmp_path / "out")), history
        )

    assert read_csv_rows(tmp_path / "out" / "Unreadable_Files") == [["File", "Fault"]]


def test_loads_flat_archive_with_missing_and_malformed_files(cramped, tmp_path):
    tea_csv = '"Tea,\nhot",2.5,0,2024-01-01,2023-12-31,Cup\r\n"Tea,\nhot",,0,2024-01-01,2099-12-31,Cup\r\n'
    files = {
        "Cup_Items.csv": 'Item\n"Tea,\nhot"\nLost\nBroken\nSide Items\n',
        "Cup_Combined_Price_History.csv": HEADER + tea_csv,
        "Teahot.CSV": "\N{BOM}" + HEADER + tea_csv,
        "Teahot (older).csv": HEADER + tea_csv.replace("2.5", "1.5"),
        "Side_Items.csv": HEADER + "Side Items,1e3,0,,,Cup",
        "Broken.csv": HEADER + "Broken,1.0,0,,,Cup\nBroken,free,0,,,Cup\n",
        "Blank.csv": "",
        "Staff.csv": "Name,Shift\n",
    }
    for name, text in files.items():
        write_master(tmp_path / "archive", text, name)
    os.utime(tmp_path / "archive" / "Teahot (older).csv", (1, 1))

    history = load_report_archive(cramped, [str(tmp_path / "archive")], str(tmp_path))

    assert_rows_equal(
        history.filter("item_type = 'Cup'").select("item", "version_no", "price"),
        [
            ("Tea,\nhot", 1, 2.5),
            ("Tea,\nhot", 2, None),
            ("Side Items", 1, 1e3),
            ("Lost", 0, None),
            ("Broken", 0, None),
        ],
    )
    assert [
        (os.path.basename(path), error)
        for path, error in read_csv_rows(tmp_path / "Unreadable_Files")[1:]
    ] == [
        ("Blank.csv", "it is empty"),
        ("Broken.csv", "record 2 is malformed"),
        ("Staff.csv", "it is neither a report nor an item list"),
    ]


def test_listing_many_report_folders_uses_few_tasks(spark, events, tmp_path):
    n_reports = 40 * spark.sparkContext.defaultParallelism
    for i in range(n_reports):
        write_master(
            tmp_path / "archive" / f"report={i}",
            f"{HEADER}Tea {i},2.5,0,,,Cup\n",
            "Tea.csv",
        )

    with events.labelled("many-folders"):
        assert (
            load_report_archive(
                spark, [str(tmp_path / "archive")], str(tmp_path / "out")
            ).count()
            == n_reports
        )

    assert (
        max(stage["tasks"] for stage in events.stages("many-folders")) < n_reports / 4
    )
