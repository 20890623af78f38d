"""Tests for the output files written by the report jobs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.matrix import count_daily_prices, pivot_by_price
from pricetrail.operators.selection import filter_by_items
from pricetrail.plans import price_reports
from pricetrail.plans.change_logs import publish_change_logs
from pricetrail.plans.exploration import explore
from pricetrail.plans.item_report import publish_item_report, publish_price_matrix
from pricetrail.plans.price_reports import (
    ReportFolder,
    publish_price_reports,
    publish_tag_histories,
    republish_reports,
)
from pricetrail.sinks.csv_reports import write_item_reports
from pricetrail.sources.master_csv import SourceError, read_master_lines
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.files import (
    MASTER_CSV,
    read_csv_outputs,
    read_csv_lines,
    read_csv_rows,
    write_master,
)
from tests.support.made_up_tables import make_dataframe, sale
from tests.support.sessions import new_session_with_conf

HEADER = "Item,Price,cost,ValidFrom,ValidTo,Type"
ALPHA_LINES = [
    "Alpha Btl,80.0,0,2024-01-01,2024-01-03,Btl",
    "Alpha Btl,90.0,0,2024-01-04,2024-01-04,Btl",
    "Alpha Btl,32.5,0,2024-01-05,2024-01-04,Btl",
    "Alpha Btl,90.0,0,2024-01-05,2099-12-31,Btl",
]
DELTA_LINES = ["Delta Btl,20.0,0,2024-01-01,2099-12-31,Btl"]
B_AND_B_LINES = [
    "B&B / Btl70,6.0,0,2024-01-01,2024-01-02,Btl",
    "B&B / Btl70,3.6,0,2024-01-03,2024-01-02,Btl",
    "B&B / Btl70,6.0,0,2024-01-03,2024-01-06,Btl",
    "B&B / Btl70,7.0,0,2024-01-07,2099-12-31,Btl",
]
EXPECTED_REPORTS = {
    "Btl_Reports/report=Alpha_Btl": [HEADER, *ALPHA_LINES],
    "Btl_Reports/report=Delta_Btl": [HEADER, *DELTA_LINES],
    "Btl_Reports/report=BB__Btl70": [HEADER, *B_AND_B_LINES],
    "Btl_Combined_Price_History": [HEADER, *ALPHA_LINES, *DELTA_LINES, *B_AND_B_LINES],
    "Btl_Items": ["Item", "Alpha Btl", "Delta Btl", "B&B / Btl70"],
    "Btl_Name_Clashes": ["Report,Item,KeepsReport"],
    "Btl_Report_Index": [
        "Report,Item,KeepsReport",
        "Alpha_Btl,Alpha Btl,true",
        "BB__Btl70,B&B / Btl70,true",
        "Delta_Btl,Delta Btl,true",
    ],
}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out [1]"


def test_rerun_after_failure_publishes_each_report_once(
    spark, tmp_path, out, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    source = write_master(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(price_reports, "write_item_list", raise_disk_full)
        publish_price_reports(spark, source, str(out))

    publish_price_reports(spark, source, str(out))

    assert read_csv_outputs(out) == EXPECTED_REPORTS
    assert len(list((out / "Btl_Reports").rglob("*.csv"))) == 3


def test_malformed_trading_day_fails_before_writing(spark, tmp_path, out):
    source = write_master(
        tmp_path, MASTER_CSV + "2024-01-05 12:00:00,5 Jan,Olives,4.0,1,Cash\n"
    )

    with pytest.raises(SourceError, match="5 Jan"):
        publish_price_reports(spark, source, str(out))

    assert not out.exists()


def test_refuses_to_overwrite_unmanaged_directory(spark, out):
    user_file = write_master(out / "Btl_Items")

    with pytest.raises(FileExistsError):
        price_reports.publish_item_list(read_master_lines(spark, user_file), str(out))

    assert read_csv_lines(out / "Btl_Items") == MASTER_CSV.splitlines()


def test_report_names_are_sanitised_and_collisions_keep_last_item(spark, tmp_path, out):
    long_name = "Gls " + "é" * 400
    names = [
        "A&B Gls",
        "AB Gls",
        "A&B Gls",
        "../Rosé ½  Gls.",
        long_name,
        long_name + "!s",
    ]
    source = write_master(
        tmp_path,
        "Date,Day_Date,Item,Price\n" + "".join(f",,{name},1\n" for name in names),
    )

    publish_price_reports(spark, source, str(out), tag="Gls")

    item_by_report = {
        report.name: read_csv_rows(report)[1][0]
        for report in (out / "Gls_Reports").glob("report=*")
    }
    assert (
        item_by_report["report=AB_Gls"] == "AB Gls"
        and item_by_report["report=..Rosé_½__Gls."] == names[3]
    )
    assert sorted(item_by_report.values()) == sorted(set(names) - {"A&B Gls"})
    assert read_csv_lines(out / "Gls_Name_Clashes")[1:] == [
        "AB_Gls,A&B Gls,false",
        "AB_Gls,AB Gls,true",
    ]
    index = read_csv_rows(out / "Gls_Report_Index")
    assert {
        f"report={report}": item
        for report, item, keeps_report in index
        if keeps_report == "true"
    } == item_by_report
    assert len(read_csv_lines(out / "Gls_Combined_Price_History")) == 1 + 5


def test_unicode_names_in_non_utf8_locale_fail_before_writing(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(
        "pricetrail.sinks.csv_reports.takes_unicode_names", lambda *_: False
    )

    with pytest.raises(SourceError, match="UTF-8 locale"):
        publish_price_reports(
            spark, write_master(tmp_path, MASTER_CSV + ",,Rosé Btl,9\n"), str(out)
        )

    assert not out.exists()


def test_large_report_is_written_in_order_by_multiple_tasks(spark, out):
    session = new_session_with_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = session.range(900, 0, -1).select(
        F.col("id").alias("version_no"), F.explode(F.lit(["a", "b"])).alias("item")
    )
    df = df.filter((F.col("item") == "a") | (F.col("version_no") <= 100))

    write_item_reports(
        df,
        str(out),
        F.col("item"),
        {"version_no": "No"},
        keep_others=True,
        file_rows=100,
    )

    assert read_csv_lines(out / "report=a") == ["No", *map(str, range(1, 901))]
    assert (
        len(list(out.glob("report=a/*.csv"))) > 4
        and len(list(out.glob("report=b/*.csv"))) == 1
    )


def test_republishing_to_existing_output_upserts_reports_by_name(spark, tmp_path, out):
    publish_price_reports(spark, write_master(tmp_path), str(out))
    sales = enumerate(["Alpha Btl", "BB  Btl70", "C Btl"])
    new_lines = make_dataframe(
        spark,
        "till_lines",
        [sale(line_id, "2024-02-01", item, 5.0) for line_id, item in sales],
    )

    outcomes = republish_reports(new_lines, ReportFolder(str(out)))

    assert_rows_equal(
        outcomes,
        [
            ("Alpha Btl", "Alpha_Btl.csv", "replaced", 4, 1),
            ("B&B / Btl70", "BB__Btl70.csv", "overwritten", 4, 0),
            ("BB  Btl70", "BB__Btl70.csv", "replaced", 0, 1),
            ("C Btl", "C_Btl.csv", "added", 0, 1),
            ("Delta Btl", "Delta_Btl.csv", "kept", 1, 1),
        ],
    )
    published = read_csv_outputs(out)
    files = set(out.glob("Btl_Reports/*/*.csv"))
    assert published["Btl_Reports/report=Alpha_Btl"] == [
        HEADER,
        "Alpha Btl,5.0,0,2024-02-01,2099-12-31,Btl",
    ]
    republish_reports(new_lines, ReportFolder(str(out)))
    assert (
        read_csv_outputs(out) == published
        and set(out.glob("Btl_Reports/*/*.csv")) == files
        and len(files) == 4
    )


def test_rerunning_one_tag_leaves_other_tags_unchanged(spark, out):
    lines = [
        sale(1, "2024-01-01", "Ale Pint", 5.0),
        sale(2, "2024-01-01", "Pint Btl", 6.0),
    ]
    publish_tag_histories(make_dataframe(spark, "till_lines", lines), str(out))
    pint_files = set(out.glob("Pint_*/*"))

    publish_tag_histories(
        make_dataframe(spark, "till_lines", [sale(1, "2024-01-01", "Gin Btl", 7.0)]),
        str(out),
        ["Btl"],
    )

    assert set(out.glob("Pint_*/*")) == pint_files
    assert read_csv_lines(out / "Pint_Items") == ["Item", "Ale Pint", "Pint Btl"]
    assert read_csv_lines(out / "Btl_Combined_Price_History") == [
        HEADER,
        "Gin Btl,7.0,0,2024-01-01,2099-12-31,Btl",
    ]


def test_change_logs_skip_excluded_lines_and_overwrite_existing_logs(
    spark, tmp_path, out
):
    source = write_master(
        tmp_path, MASTER_CSV + "soon,2024-01-05,Alpha Btl,1.0,100,Cash\n"
    )
    publish_change_logs(spark, source, None, str(out))
    assert [row[0] for row in read_csv_rows(out / "Change_Log_Index")] == [
        "Item",
        "Alpha Btl",
        "B&B / Btl70",
    ]

    publish_change_logs(spark, source, ["Alpha Btl"], str(out))

    assert read_csv_outputs(out / "Change_Logs") == {
        f"report={read_csv_rows(out / 'Change_Log_Index')[1][1]}": [
            "Date,Price,Sale_Date,Change_in_Price",
            "2024-01-02 19:00:00,80.0,2024-01-02,True",
            "2024-01-04 18:00:00,90.0,2024-01-04,True",
        ]
    }


@pytest.mark.parametrize(
    "record",
    ["soon,2024-01-05,Alpha Btl,1,1,Cash", "2024-01-05 12:00:00,soon,Tea,1,100,Cash"],
)
def test_change_logs_fail_on_invalid_timestamp_in_included_line_or_any_invalid_date(
    spark, tmp_path, out, record
):
    with pytest.raises(SourceError, match="'soon' in record 15"):
        publish_change_logs(
            spark, write_master(tmp_path, MASTER_CSV + record), None, str(out)
        )

    assert not out.exists()


def test_item_report_writes_daily_prices_and_price_matrix(spark, tmp_path, out):
    publish_item_report(
        read_master_lines(spark, write_master(tmp_path)), "B&B / Btl70", str(out)
    )

    # The same-day tie-break selects the price dip, which is forward-filled; the change after the last trading day is ignored.
    assert [row[1] for row in read_csv_rows(out / "Daily_Prices")] == [
        "Price",
        "",
        "6.0",
        "3.6",
        "3.6",
        "3.6",
        "3.6",
    ]
    assert read_csv_lines(out / "Price_Matrix/sheet=1") == [
        "Sale_Date,3.6,6.0,7.0",
        "2024-01-02,0,1,0",
        "2024-01-03,1,2,0",
        "2024-01-07,0,0,1",
    ]


def test_pivot_by_price_returns_one_column_per_price(spark, tmp_path):
    lines = filter_by_items(
        read_master_lines(spark, write_master(tmp_path)), ["B&B / Btl70", "Delta Btl"]
    )

    pivoted = pivot_by_price(count_daily_prices(lines))

    assert pivoted.columns == ["item", "sale_date", "p_3_6", "p_6_0", "p_7_0"]
    assert [row[2:] for row in to_sorted_rows(pivoted)] == [
        (0, 1, 0),
        (1, 2, 0),
        (0, 0, 1),
    ]


def test_wide_price_matrix_is_split_across_sheets(spark, out):
    lines = make_dataframe(
        spark,
        "till_lines",
        [sale(day, f"2024-01-0{day}", "Tea", 4.0 - day) for day in (1, 2, 3)],
    )

    publish_price_matrix(lines, "Tea", str(out), sheet_width=2)

    assert read_csv_outputs(out / "Price_Matrix") == {
        "sheet=1": [
            "Sale_Date,1.0,2.0",
            "2024-01-01,0,0",
            "2024-01-02,0,1",
            "2024-01-03,1,0",
        ],
        "sheet=2": ["Sale_Date,3.0", "2024-01-01,1", "2024-01-02,0", "2024-01-03,0"],
    }
    publish_price_matrix(lines, "Tea", str(out), sheet_width=3)
    assert list(read_csv_outputs(out / "Price_Matrix")) == ["sheet=1"]


def test_exploration_outputs_preserve_all_source_columns(spark, tmp_path, out):
    header, *records = (f"{line},Note" for line in MASTER_CSV.splitlines())
    source = write_master(tmp_path, "\n".join([header, *records]))

    explore(
        spark,
        source,
        str(out),
        item="Alpha Btl",
        limit=80,
        day=date(2024, 1, 5),
        watchlist=["Delta Btl"],
    )

    assert read_csv_lines(out / "Low_Price_Lines") == [header, records[4]]
    assert read_csv_lines(out / "Day_Lines") == [
        header,
        records[4],
        records[5],
        records[13],
    ]
    assert read_csv_lines(out / "Drilldown_Lines") == [header, records[13]]
    assert "top_day,Alpha Btl,2" in read_csv_lines(out / "Summary")
