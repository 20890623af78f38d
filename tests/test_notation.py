"""Tests for alternative number, date and null formats, using synthetic files."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from pricetrail.cli import main
from pricetrail.functions.notation import COMMON_NOTATION, to_plain_decimal
from pricetrail.plans.ingest import standardise_master
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.files import read_csv_lines, write_master
from tests.support.made_up_tables import make_dataframe

MIXED_FORMAT_CSV = """\
Date,Day_Date,Item,Price,Table,Payment
2024-01-03T10:00:00,03/01/2024,A Btl,1.2e7,1,Cash
02/01/2024 09:30,#N/A,A Btl,.5,NULL,nan
soon,2024-01-02,Tea,free,1,Cash
"""


def test_numeric_formats_are_normalised_to_shortest_plain_decimal(spark):
    parts = (
        ("", "+", "-"),
        ("", "0", "007", "100"),
        ("", ".", ".0", ".050"),
        ("", "e0", "E-4", "e+12", "e100", "e"),
    )
    texts = ["".join(tokens) for tokens in product(*parts)]

    parsed = make_dataframe(spark, "price string", [(text,) for text in texts]).select(
        "price", COMMON_NOTATION.reading("price")
    )

    assert_rows_equal(
        parsed, [(text, brute_force.standard_price(text)) for text in texts]
    )


def test_doubles_round_trip_without_scientific_notation(spark):
    prices = make_dataframe(
        spark,
        "price double",
        [(price,) for price in (1.2e7, -1e-7, 5e-324, 1.7e308, 0.1, float("inf"))],
    )

    for price, text in prices.select(
        "price", to_plain_decimal(F.col("price"))
    ).collect():
        assert float(text) == price and "E" not in text


def test_standardise_master_is_idempotent(spark, tmp_path):
    standardise_master(
        spark,
        write_master(tmp_path, MIXED_FORMAT_CSV),
        str(tmp_path / "once"),
        COMMON_NOTATION,
    )

    repair_log = standardise_master(
        spark,
        str(tmp_path / "once/Standard_Master"),
        str(tmp_path / "twice"),
        COMMON_NOTATION,
    )

    assert read_csv_lines(tmp_path / "twice/Standard_Master")[1:] == [
        "2024-01-03 10:00:00,2024-01-03,A Btl,12000000.0,1,Cash",
        "2024-01-02 09:30:00,,A Btl,0.5,,",
        "soon,2024-01-02,Tea,free,1,Cash",
    ]
    assert_rows_equal(
        repair_log.select("line_no", "new_text"), [(3, "soon"), (3, "free")]
    )
    assert read_csv_lines(tmp_path / "twice/Repair_Counts")[1:] == [
        "price,unreadable,1",
        "sold_at,unreadable,1",
    ]


def test_lenient_jobs_accept_mixed_formats_and_write_plain_decimals(
    spark, tmp_path, caplog
):
    source = write_master(tmp_path, MIXED_FORMAT_CSV)
    assert main(["publish", source, str(tmp_path)]) == 1

    for command in (["publish"], ["change-logs"], ["item", "--item", "A Btl"]):
        assert main([*command, source, str(tmp_path), "--lenient"]) == 0

    assert read_csv_lines(tmp_path / "Btl_Reports/report=A_Btl")[1:] == [
        "A Btl,0.5,0,2024-01-02,2024-01-02,Btl",
        "A Btl,12000000.0,0,2024-01-03,2099-12-31,Btl",
    ]
    assert (
        read_csv_lines(next(tmp_path.glob("Change_Logs/report=*")))[2]
        == "2024-01-03 10:00:00,12000000.0,2024-01-03,True"
    )
    assert (
        read_csv_lines(tmp_path / "Price_Matrix/sheet=1")[0]
        == "Sale_Date,0.5,12000000.0"
    )
    assert "1 values of Date are unreadable" in caplog.text
