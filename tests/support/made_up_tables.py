"""Builders for small test datasets. All rows are synthetic, and most are deliberate edge cases."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pricetrail.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_HOT_ITEM = "Drovnash Ember Btl"
_LONG_NAME = "Open Order Btl: " + "lemon ice tray later " * 30
_ITEMS = (
    *(
        "Drovnash Ember Gls",
        "Drovnash Ember - Gls",
        "Drovnash  Ember Btl",
        "DROVNASH EMBER BTL",
        "Drovnesh Embr Btl",
    ),
    *(
        "A&B Btl",
        "AB Btl",
        "A/B Btl",
        " AB Btl ",
        "Btl",
        "Btl or Gls",
        "Gls Pint",
        "Oak 12Y Btl",
        "Oak 15Y Btl",
    ),
    *(
        'Pie 12"',
        '"Old", Dry Btl',
        "Two\nLines Btl",
        "Back\\slash Btl",
        "#1 Btl",
        "a|b=c%20 Btl",
        "../Btl",
    ),
    *(
        "Rosé ½-Btl",
        "Rose\N{COMBINING ACUTE ACCENT} ½-Btl",
        "Punch \N{TROPICAL DRINK} Btl",
    ),
    *("\N{CJK UNIFIED IDEOGRAPH-20000} Btl", "\N{FULLWIDTH TILDE} Btl"),
    *("Two\r\nLines Btl", "Two\rLines Btl", "Tab\tBtl", '"Btl"', '""'),
    *("abcd", "abce", "abfe", "agfe", "x", "yz", "?!", "--", "", "NA", None),
    *(_LONG_NAME, _LONG_NAME + "s", _LONG_NAME.replace("Open", "Opne")),
)
_EDGE_CASE_PRICES = (
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -4.0,
    3.5,
    3.5 + 1e-13,
    30.0,
    79.99,
    80.0,
    1.25e7,
    1e-5,
)

# In New York, daylight saving time ends on the first of these dates and starts on the second.
_START_TIMES = (
    datetime(2024, 11, 3),
    datetime(2025, 3, 9),
    datetime(2025, 3, 28),
    datetime(2025, 5, 6),
)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to a data folder; any table missing from `tables` is written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a flat DDL schema or a table name."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS.get(schema, schema), rows), SCHEMAS.get(schema, schema)
    )


def sale(
    line_id: int,
    sold_at: str | datetime | None,
    item: str,
    price: float | None,
    table_no: int = 1,
) -> tuple:
    """Build a cash sale row whose trading day is the calendar date of `sold_at`."""
    timestamp = datetime.fromisoformat(sold_at) if isinstance(sold_at, str) else sold_at
    return (
        line_id,
        timestamp,
        timestamp and timestamp.date(),
        item,
        price,
        table_no,
        "Cash",
    )


def generate_edge_case_tables(
    seed: int = 0, size: int = 1_500
) -> dict[str, list[tuple]]:
    """All tables, with a third of the rows on one item, a flood of copies, tied times and every kind of gap."""
    rng = random.Random(seed)
    sales = [_generate_sale(rng) for _ in range(size)]
    sales += [
        (datetime(2025, 5, 8, 20), date(2025, 5, 8), _HOT_ITEM, 90.0, 7, "Cash")
    ] * (size // 5)
    renamed = [
        (1, "Cider Btl"),
        (2, "Cidre Btl"),
        (2, "Cider Btl."),
        (20, "Ciderr Btl"),
    ]
    sales += [
        (datetime(2025, 4, day), date(2025, 4, day), item, 6.0, 1, "Cash")
        for day, item in renamed
    ]
    rng.shuffle(sales)
    lines = [
        (line_id, *sale)
        for line_id, sale in zip(rng.sample(range(-50, 10 * size), len(sales)), sales)
    ]
    referenced_ids = [line[0] for line in lines[:60]] + [
        10 * size + offset for offset in range(20)
    ]
    item_names = [item for item in _ITEMS if item is not None]
    return {
        "till_lines": lines,
        "till_export": [(line[0], *_to_raw_fields(rng, line[1:])) for line in lines],
        "export_files": [_generate_export_file(rng, file_id) for file_id in range(60)],
        "till_updates": _updates(rng, referenced_ids),
        "past_reports": [
            _generate_report_row(rng, row_id)
            for row_id in rng.sample(range(5_000), size // 3)
        ],
        "price_requests": [
            (key, _item(rng), _generate_lookup_date(rng)) for key in range(size // 3)
        ],
        "item_watchlist": [
            (key, _item(rng), rng.choice((None, NAN, INF, 5.0, 80.0, 95.0)))
            for key in range(40)
        ],
        "line_reviews": [
            (key, rng.choice(referenced_ids), rng.choice((0, 0, 1, None, 2)))
            for key in range(150)
        ],
        "name_reviews": [
            (key, *rng.choices(item_names[:9], k=2), rng.choice((0, 1, None)))
            for key in range(80)
        ],
    }


def _maybe_replace(rng: random.Random, value: object, *replacements: object) -> object:
    return rng.choice(replacements) if rng.random() < 0.12 else value


def _item(rng: random.Random) -> str | None:
    return (
        _HOT_ITEM
        if rng.random() < 1 / 3
        else rng.choice(_ITEMS[:3] if rng.random() < 0.3 else _ITEMS)
    )


def _generate_sale(rng: random.Random) -> tuple:
    period = rng.randrange(len(_START_TIMES))
    sold_at = _START_TIMES[period] + timedelta(
        days=rng.randrange(6), minutes=30 * rng.randrange(48)
    )
    sold_at += _maybe_replace(
        rng, timedelta(), timedelta(microseconds=1), timedelta(seconds=-1)
    )
    day = (sold_at - timedelta(hours=5)).date()
    price = (
        rng.choice(_EDGE_CASE_PRICES)
        if rng.random() < 0.3
        else (84.0, 88.0, 84.0, 90.0)[period]
    )
    return (
        _maybe_replace(
            rng,
            sold_at,
            None,
            sold_at,
            sold_at,
            sold_at - timedelta(days=400),
            sold_at + timedelta(days=40),
        ),
        _maybe_replace(rng, day, None, day, day - timedelta(days=1)),
        _item(rng),
        price,
        rng.choice((None, 1, 2, 7, 7, 7, 7, 7, 100, 200)),
        _maybe_replace(
            rng, "Cash", None, "Credit", "Credit", "credit", "Credit ", "Credit Card"
        ),
    )


def _to_raw_fields(rng: random.Random, sale: tuple) -> list[str | None]:
    sold_at, day, item, price, table_no, payment = sale
    time_text = sold_at and f"{sold_at:%Y-%m-%d %H:%M:%S}"
    invalid_times = (
        "2025-02-30 10:00:00",
        "2025-05-08 24:00:00",
        "2025-5-8 9:00:00",
        "2025-05-08T10:00:00",
        "########",
    )
    return [
        _maybe_replace(
            rng,
            time_text,
            "NA",
            "",
            "2025-05-08",
            f"{time_text} ",
            f"{time_text}\n",
            *invalid_times,
        ),
        _maybe_replace(rng, day and str(day), "N/A", "null", ""),
        item,
        _maybe_replace(
            rng,
            None if price is None else str(price),
            "4,50",
            "1e3",
            ".5",
            "5.",
            "+5",
            " 5",
            "-7",
            "NaN",
        ),
        _maybe_replace(
            rng,
            table_no and str(table_no),
            "100.0",
            "100.00",
            "T7",
            "-1",
            "1234567890",
            "007",
        ),
        _maybe_replace(rng, payment, "null", "NULL"),
    ]


def _generate_export_file(rng: random.Random, file_id: int) -> tuple:
    headers = ["Date", "Day_Date", "Item", "Price", "Table", "Payment", "Note"]
    column_indices = rng.sample(range(7), rng.choice((7, 7, 7, 6)))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(("\n", "\r\n", "\n\n")),
        quoting=_maybe_replace(rng, 0, 1),
    )
    writer.writerow(headers[i] for i in column_indices)
    for _ in range(2_100 if file_id == 7 else rng.randrange(6)):
        fields = [
            (field or "").replace("\n", " ")
            for field in _to_raw_fields(rng, _generate_sale(rng))
        ] + ['a, "b",']
        fields[1] = _maybe_replace(rng, fields[1], fields[1], "2025-13-01", "8 May")
        record = [fields[i] for i in column_indices]
        writer.writerow(
            _maybe_replace(rng, record, record[:3], record[:3], [*record, ""], [" "])
        )
    file_text = rng.choice(("", "\N{BOM}", "\n")) + buffer.getvalue()
    content = (
        file_text
        if file_id == 7
        else _maybe_replace(rng, file_text, None, "", "\N{BOM}\r\n")
    )
    till = ("1", "01", "7")[file_id % 3]
    name = (
        f"till{till}_2025-04-{24 + file_id // 8}.csv"
        if file_id % 5
        else f"till_{till}.csv"
    )
    return file_id, name, datetime(2025, 5, 9, rng.randrange(3)), content


def _updates(rng: random.Random, line_ids: Sequence[int]) -> list[tuple]:
    operations = ("put", "put", "void", "Void")
    updates = [
        (key, rng.choice(line_ids), rng.choice(operations), *_generate_sale(rng))
        for key in range(150)
    ]
    updates.append(
        (
            150,
            line_ids[-1],
            "put",
            datetime(2022, 1, 1, 12),
            None,
            "Tea",
            2.0,
            None,
            None,
        )
    )
    updates += rng.choices(updates, k=30) + [updates[0]] * 80
    rng.shuffle(updates)
    return updates


def _generate_report_row(rng: random.Random, row_id: int) -> tuple:
    valid_from = date(2022, 12, 1) + timedelta(rng.randrange(200))
    valid_to = valid_from + timedelta(rng.choice((-1, 0, 0, 1, 2, 3, 7, 31, 64)))
    return (
        row_id,
        _maybe_replace(rng, _item(rng), "Gone Btl"),
        rng.choice(_EDGE_CASE_PRICES) if rng.random() < 0.3 else 84.0,
        0,
        _maybe_replace(rng, valid_from, None, valid_from, date(2022, 12, 1)),
        _maybe_replace(rng, valid_to, None, date(2099, 12, 31), date(2099, 12, 31)),
        _maybe_replace(rng, "Btl", "Gls", "Gls", None),
    )


def _generate_lookup_date(rng: random.Random) -> date | None:
    day = rng.choice(
        (date(2022, 11, 25), date(2023, 3, 1), date(2025, 3, 1))
    ) + timedelta(rng.randrange(100))
    return rng.choice(
        (
            day,
            day,
            date(2023, 1, 1),
            _maybe_replace(rng, day, None, date(1960, 1, 1), date(2099, 12, 31)),
        )
    )
