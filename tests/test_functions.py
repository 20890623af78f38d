"""Table-driven tests for column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricetrail.functions import csv_text, names, parsing
from tests.support.made_up_tables import make_dataframe

CASES = {
    names.slug: {
        "B&B / Btl70": "BB__Btl70",
        "Two  Spaces Btl.": "Two__Spaces_Btl.",
        "Rosé ½-Btl": "Rosé_½-Btl",
        "Rose\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{TROPICAL DRINK}": "Rose",
    },
    names.name_core: {" Añejo No.5 - BTL": "añejono5btl", "?!": ""},
    names.serving: {
        "Gls of Btl": "Btl",
        "Half Pint": "Pint",
        "btl": "other",
        None: "other",
    },
    parsing.parse_time: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29 10:00:00",
                "2024-01-01 23:59:60",
                "2024-01-01 10:00",
                "0000-01-01 00:00:00",
            ]
        ),
    },
    parsing.parse_day: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2024-2-9", "2024-02-29 ", "2024-02-29\n"]),
    },
    parsing.parse_price: {
        "12": 12.0,
        "-0.50": -0.5,
        **dict.fromkeys(["4,50", "1e3", "5.", "5d", "Infinity", "٥"]),
    },
    parsing.parse_table: {
        "100.0": 100,
        "007": 7,
        **dict.fromkeys(["100.00", "-1", "T7", "1234567890"]),
    },
    parsing.present: {
        " NA": " NA",
        "NULL": "NULL",
        **dict.fromkeys(parsing.MISSING_TOKENS),
    },
    csv_text.csv_lines: {"\N{BOM}a\r\n\r\n b\n\n": ["a", " b"], "": [], None: None},
    csv_text.csv_fields: {
        "a,,": ["a", "", ""],
        '"a,""b""",,""': ['a,"b"', "", ""],
        'Pie 12",2': ['Pie 12"', "2"],
        '"' + 'x""' * 50_000 + '",1': ['x"' * 50_000, "1"],
    },
}


def apply_to_texts(spark, function, texts):
    df = make_dataframe(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression_returns_expected_values(spark, function):
    assert apply_to_texts(spark, function, CASES[function]) == CASES[function]


def test_report_names_are_unique_and_within_filename_length_limit(spark):
    items = [
        "",
        "?",
        "é",
        "è",
        "e",
        "\N{CJK UNIFIED IDEOGRAPH-20000}" * 300,
        "x" * 300 + "a",
        "x" * 300 + "b",
    ]

    unique_names = apply_to_texts(spark, names.unique_report_name, items).values()
    report_names = apply_to_texts(
        spark, names.report_name, [*items, "x" * 248, "x" * 249]
    )

    assert len(set(unique_names)) == len(items) and report_names["x" * 248] == "x" * 248
    assert all(
        len(f"report={name}".encode()) <= 255
        for name in [*unique_names, *report_names.values()]
    )
