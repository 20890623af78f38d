"""Tests for reading the master CSV and delivery folders. All file contents are synthetic, some deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime

import pytest

from pricetrail.distributed.sizing import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from pricetrail.functions.notation import Notation
from pricetrail.sinks.csv_reports import write_master_csv
from pricetrail.sources.deliveries import (
    parse_delivery_lines,
    classify_deliveries,
    read_delivery_folder,
)
from pricetrail.sources.master_csv import (
    MasterFile,
    SourceError,
    read_master_lines,
    read_master_text,
    read_tagged_sales,
)
from tests.support.compare import assert_rows_equal
from tests.support.files import write_master
from tests.support.made_up_tables import make_dataframe
from tests.support.sessions import new_session_with_conf

HEADER = "Date,Day_Date,Item,Price\n"


@pytest.mark.parametrize("multiline", [False, True])
def test_maps_columns_by_name_and_preserves_extra_columns(spark, tmp_path, multiline):
    text = '\N{BOM}Price,Till No.,Item,Day_Date,Date\r\n4.5,3," Pie, 12"" ",2024-01-02,#####\r\n'

    lines = read_master_text(
        spark, MasterFile(write_master(tmp_path, text), multiline=multiline)
    )

    assert lines.columns == [
        "line_no",
        "sold_at",
        "day_date",
        "item",
        "price",
        "table_no",
        "payment",
        "Till No.",
    ]
    assert_rows_equal(
        lines, [(1, "#####", "2024-01-02", ' Pie, 12" ', "4.5", None, None, "3")]
    )


def test_missing_value_tokens_and_invalid_timestamps_become_null(spark, tmp_path):
    text = (
        HEADER
        + "2024-02-30 10:00:00,NA,null,N/A\n2024-02-29 10:00:00,2024-02-29,Tea,-2\n"
    )

    assert_rows_equal(
        read_master_lines(spark, write_master(tmp_path, text)).drop(
            "table_no", "payment"
        ),
        [
            (1, None, None, None, None),
            (2, datetime(2024, 2, 29, 10), date(2024, 2, 29), "Tea", -2.0),
        ],
    )


def test_custom_formats_preserve_local_time_in_dst_gap(cramped, tmp_path):
    source = write_master(
        tmp_path,
        HEADER + "09/03/2025 02:30,8.3.2025,Tea,2\n09/03/2025 02:30 sharp,NA,Tea,2\n",
    )

    lines = read_master_lines(
        cramped, MasterFile(source, Notation(("dd/MM/yyyy HH:mm",), ("d.M.yyyy",)))
    )

    assert_rows_equal(
        lines.select("sold_at", "day_date"),
        [(datetime(2025, 3, 9, 2, 30), date(2025, 3, 8)), (None, None)],
    )


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (
            HEADER + ",2024-01-01,Tea,2\n,2024-13-01,Tea,2\n",
            "1 malformed Day_Date .* '2024-13-01' in record 2",
        ),
        (HEADER + ',,"Pie, short"\n,,Pie, large,2\n', "record 2 has more fields"),
        (
            HEADER + ',,Tea,2\n,,Tea,"2\n' + ",,Tea,2\n" * 3,
            "record 2 .*has a quote that does not close",
        ),
        ("Date,Item\n", "lacks the column.* Day_Date, Price"),
        ("", "lacks the column"),
    ],
)
@pytest.mark.parametrize("multiline", [False, True])
def test_rejects_malformed_file(spark, tmp_path, text, message, multiline):
    with pytest.raises(SourceError, match=message):
        read_master_lines(
            spark, MasterFile(write_master(tmp_path, text), multiline=multiline)
        )


@pytest.mark.parametrize(
    ("records", "multiline", "message"),
    [
        (',,"Pie,\nshort"\n', False, "record 1 has a quote that does not close"),
        (',,"Pie,\nshort"\n,,Pie, large,2\n', True, "record 2 has more fields"),
        (
            ',,"Tea,2\n,,Cake,3\n,,"Pie",4\n',
            True,
            "record 1 has a quote that closes in mid-field",
        ),
    ],
)
def test_quotes_never_silently_merge_records(
    spark, tmp_path, records, multiline, message
):
    with pytest.raises(SourceError, match=message):
        read_master_lines(
            spark,
            MasterFile(write_master(tmp_path, HEADER + records), multiline=multiline),
        )


@pytest.mark.parametrize("multiline", [False, True])
def test_parallel_read_handles_literal_quotes_and_mixed_line_endings(
    spark, tmp_path, multiline
):
    records = (
        f',,Pizza 12",{i}' + ("\r\n", "\n", "\n\n")[i % 3] for i in range(1, 501)
    )
    source = MasterFile(
        write_master(tmp_path, HEADER + "".join(records)), multiline=multiline
    )

    lines = read_master_lines(
        new_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": 700}), source
    )

    assert len(lines.inputFiles()) > 10
    assert_rows_equal(
        lines.select("line_id", "item", "price"),
        [(i, 'Pizza 12"', float(i)) for i in range(1, 501)],
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {TASK_ROWS_SETTING: 60, BROADCAST_BYTES_SETTING: -1}],
    ids=["roomy", "cramped"],
)
def test_reads_single_multiline_file_in_parallel(spark, tmp_path, limits):
    rng, buffer = random.Random(5), io.StringIO()
    fields = [
        "x" + "".join(rng.choices(["\n", "\r\n", '"', ",", "pie"], k=rng.randrange(6)))
        for _ in range(600)
    ]
    rows = [(i, *fields[2 * i - 2 : 2 * i]) for i in range(1, 301)] + [
        (301, "long\n" * 900, "Cash")
    ]
    csv.writer(buffer).writerows(
        ("", "", item, "", payment) for _, item, payment in rows
    )
    source = MasterFile(
        write_master(
            tmp_path, f"Date,Day_Date,Item,Price,Payment\n{buffer.getvalue()}"
        ),
        multiline=True,
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 900,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }

    lines = read_master_text(
        new_session_with_conf(spark, {**split_conf, **limits}), source
    )

    assert len(lines.inputFiles()) > 3
    assert_rows_equal(lines.select("line_no", "item", "payment"), rows)


@pytest.mark.parametrize(
    ("rest", "message"), [("", "close$"), ('\n\n\nend"\n', "close within 3 lines")]
)
def test_unclosed_quote_error_reports_record_number(spark, tmp_path, rest, message):
    path = write_master(tmp_path, f'{HEADER},,"a\nb\nc"\n,,Tea\n,,"Pie{rest}')

    with pytest.raises(SourceError, match=f"record 3 of .* does not {message}"):
        read_master_lines(spark, MasterFile(path, multiline=True, max_record_lines=3))


def test_read_tagged_sales_scans_source_once_and_stores_only_matching_sales(
    spark, events, tmp_path
):
    source = write_master(
        tmp_path,
        HEADER + ",,A Btl,2\n" + "2024-01-02 10:00:00,,Tea,1\n" * 999 + ",,A Btl,3\n",
    )

    with events.labelled("tagged-sales"):
        sales, origin = read_tagged_sales(spark, source, "Btl")

    assert (
        origin == date(2024, 1, 2) and 1_000 < events.rows_read("tagged-sales") < 1_010
    )
    assert spark.read.parquet(*sales.inputFiles()).count() == 2
    assert [row.price for row in sales.orderBy("line_id").collect()] == [2.0, 3.0]


def test_lines_are_numbered_in_order_across_splits_and_part_files(spark, tmp_path):
    for part, name in enumerate(["sales_9.csv", "sales_10.csv"]):
        write_master(
            tmp_path,
            HEADER + "".join(f",,Tea,{part * 500 + i}\n" for i in range(1, 501)),
            name,
        )

    lines = read_master_lines(
        new_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": 700}),
        str(tmp_path),
    )

    assert_rows_equal(
        lines.select("line_id", "price"),
        [(line_id, float(line_id)) for line_id in range(1, 1_001)],
    )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_master(tmp_path, HEADER + ",,Tea,2\n", "1.csv")
    write_master(tmp_path, "Date,Day_Date,Price,Item\n,,2,Tea\n", "2.csv")

    with pytest.raises(SourceError, match="does not have the header"):
        read_master_lines(spark, str(tmp_path))


def test_round_trip_preserves_special_characters_and_long_names(spark, tmp_path):
    names = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "ends\n",
        '"',
        '""',
        'a"',
        "\\",
        '\\"',
        "a,b",
        " ",
        "#",
        "a\0b",
        "x" * 70_000,
    ]
    rows = [
        (line_no, "#", None, name, None, None, name)
        for line_no, name in enumerate(names, 1)
    ]

    write_master_csv(
        make_dataframe(spark, "till_export", rows[::-1]), str(tmp_path / "master")
    )

    assert_rows_equal(
        read_master_text(spark, MasterFile(str(tmp_path / "master"), multiline=True)),
        rows,
    )


def test_reads_deliveries_from_folder(spark, tmp_path):
    write_master(
        tmp_path / "bar", "\N{BOM}Item,Price\r\n\r\nCrêpe,4\r\nTea\r\n", "monday.csv"
    )
    write_master(
        tmp_path / "terrace", 'Table,Item\n7.0,"A ""B"", C",surplus\n', "monday.csv"
    )
    write_master(tmp_path, "not a delivery", "notes.txt")

    lines = parse_delivery_lines(read_delivery_folder(spark, str(tmp_path)))

    assert lines.select("file_id").distinct().count() == 2
    assert_rows_equal(
        lines.select("record_no", "item", "price", "table_no"),
        [(1, "Crêpe", 4.0, None), (2, "Tea", None, None), (1, 'A "B", C', None, 7)],
    )


def test_every_delivered_file_is_classified_or_raises(spark, tmp_path):
    input_dir = tmp_path / "in box [1]"
    for name, text in {"a.csv": HEADER, "B 100%.CSV": HEADER, "zero é.csv": ""}.items():
        write_master(input_dir, text, name)

    deliveries = read_delivery_folder(spark, str(input_dir))

    classified_df = deliveries.join(classify_deliveries(deliveries), "file_id").select(
        "file_name", "verdict"
    )
    assert_rows_equal(
        classified_df, [("a.csv", "ok"), ("B 100%.CSV", "ok"), ("zero é.csv", "empty")]
    )
    write_master(input_dir / "bar", HEADER, "_x.csv")
    with pytest.raises(SourceError, match="_x.csv cannot be read"):
        read_delivery_folder(spark, str(input_dir))
