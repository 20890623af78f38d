"""Tests for duplicate export and rename detection on synthetic lines, including the plans for oversized groups."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.bills import find_duplicate_exports
from pricetrail.operators.renames import build_history_across_renames, detect_renames
from pricetrail.sources.tables import read_lines
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, connect_duckdb
from tests.support.made_up_tables import NAN, make_dataframe, sale, write_tables

EVENING = datetime(2024, 1, 1, 20)


def test_flags_duplicate_exports_but_not_repeat_orders(spark):
    orders = [
        (0, "abab"),
        (1, "aa"),
        (2, "aba"),
        (0, "ab"),
        (1, "aaa"),
        (2, "ab"),
        (1, "aa"),
    ]
    sales = [(minute, item) for minute, items in orders for item in items]
    lines = [
        sale(key, EVENING + timedelta(minutes=minute), item, 2.0)
        for key, (minute, item) in enumerate(sales)
    ]

    duplicates = find_duplicate_exports(make_dataframe(spark, "till_lines", lines))

    assert_rows_equal(
        duplicates.select("line_id", "kept_line_id"),
        [(2, 0), (3, 1), (9, 0), (10, 1), (16, 4), (17, 5)],
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_duplicate_exports_match_brute_force_for_interleaved_bills(
    request, session, tmp_path
):
    rng, lines = random.Random(3), []
    for offset, table_no in enumerate((None, 1, 2)):
        sales = []
        for _ in range(40):
            sold_at = EVENING + timedelta(microseconds=rng.randrange(3))
            sequence = rng.choices(
                [("a", 1.0), ("a", None), ("a", NAN), (None, 1.0)], k=rng.randint(1, 4)
            )
            sales += [
                (sold_at, *line) for line in sequence * rng.choice((1, 1, 2, 3, 12))
            ]
        lines += [sale(3 * i + offset, *line, table_no) for i, line in enumerate(sales)]
    data_dir = write_tables(tmp_path, {"till_lines": lines})

    duplicates = find_duplicate_exports(
        read_lines(request.getfixturevalue(session), data_dir)
    )

    assert_rows_equal(
        duplicates, brute_force.double_exported_bills(connect_duckdb(data_dir))
    )


def test_history_follows_rename_chain_with_one_successor_per_name(spark):
    sales = [
        (1, "Cidre", 5.0),
        (9, "Cider", 5.0),
        (9, "Cidres", 9.0),
        (12, "Cider", 6.0),
        (20, "A Cider", 7.0),
    ]
    lines = [
        sale(key, datetime(2024, 1, day), item, price)
        for key, (day, item, price) in enumerate(sales)
    ]

    history = build_history_across_renames(make_dataframe(spark, "till_lines", lines))

    assert_rows_equal(
        history.select("item", "version_no", "sold_as"),
        [
            ("A Cider", 1, "Cidre"),
            ("A Cider", 2, "Cider"),
            ("A Cider", 3, "A Cider"),
            ("Cidres", 1, "Cidres"),
        ],
    )


def test_many_variants_of_one_normalised_name_form_a_rename_chain(spark):
    suffix = F.translate(F.col("id").cast("string"), "0123456789", "!#$%&()*+-")
    sold_at = F.lit(EVENING).cast("timestamp_ntz") + F.make_dt_interval(
        mins=F.col("id").cast("int")
    )
    lines = spark.range(20_000).select(
        F.concat(F.lit("Tea"), suffix).alias("item"), sold_at.alias("sold_at")
    )

    rename_counts = detect_renames(lines).agg(
        F.count("*"), F.count_distinct("item"), F.count_distinct("old_item")
    )

    assert_rows_equal(rename_counts, [(19_999,) * 3])


def test_repeat_orders_are_filtered_before_sequence_comparison(spark, events):
    n_lines = 30_000
    lines = spark.range(n_lines).selectExpr(
        "id AS line_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id div 3)) AS sold_at",
        "date'2024-01-01' AS day_date",
        "if(id % 6 = 0, 'Tea', 'Ale') AS item",
        "2d AS price",
        "int(id div 3 % 50) AS table_no",
        "'Cash' AS payment",
    )

    with events.labelled("repeat-orders"):
        assert find_duplicate_exports(lines).collect() == []

    assert (
        sum(
            stage["shuffle.write.recordsWritten"]
            for stage in events.stages("repeat-orders")
        )
        < 2.1 * n_lines
    )
