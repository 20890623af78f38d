"""Strict parsing of point-of-sale export fields into typed values, with no trimming or format inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# Maps each sale line column to its CSV header.
HEADERS = {
    "sold_at": "Date",
    "day_date": "Day_Date",
    "item": "Item",
    "price": "Price",
    "table_no": "Table",
    "payment": "Payment",
}

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TABLE_NO_PATTERN = r"[0-9]{1,9}(\.0)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def present(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp, returning null if invalid."""
    return F.when(matches(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return F.when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal with an optional minus sign, returning null if invalid."""
    return F.when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def parse_table(text: Column) -> Column:
    """Parse a table number, returning null if invalid. Accepts spreadsheet-style values such as '12.0'."""
    return F.when(
        matches(text, _TABLE_NO_PATTERN),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


_PARSERS = {
    "sold_at": parse_time,
    "day_date": parse_day,
    "price": parse_price,
    "table_no": parse_table,
}


def parse_sale_columns() -> list[Column]:
    """Parse the six sale line columns from string columns of the same names."""
    return [_PARSERS.get(name, present)(F.col(name)).alias(name) for name in HEADERS]


def is_malformed(col_name: str) -> Column:
    """Check whether a string column has a non-missing value that cannot be parsed."""
    return (
        present(F.col(col_name)).isNotNull()
        & _PARSERS[col_name](F.col(col_name)).isNull()
    )


def malformed_fields(text: Column) -> Column:
    """Return the comma-separated names of parsed columns that are null despite a raw value in the `text` struct."""
    failures = (
        F.when(F.isnull(name) & present(text[name]).isNotNull(), name)
        for name in _PARSERS
    )
    return F.concat_ws(",", *failures)
