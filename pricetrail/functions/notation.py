"""Normalization of alternative timestamp, date, price and missing-value formats to the standard format."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.parsing import (
    HEADERS,
    matches,
    parse_day,
    parse_price,
    parse_time,
)

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?"
_NUMBER_PARTS_PATTERN = r"([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,3}))?"
_PLAIN_DECIMAL_PATTERN = r"(?!-0\.0\z)-?(0|[1-9][0-9]*)\.(0|[0-9]*[1-9])"


@dataclass(frozen=True)
class Notation:
    """Input formats accepted in addition to the standard ones in `pricetrail.functions.parsing`, which always apply.

    Attributes:
        time_formats: Spark datetime patterns for `Date`, with up to second precision, such as 'dd/MM/yyyy HH:mm'.
        day_formats: Spark datetime patterns for `Day_Date`.
        missing_marks: Strings to treat as null.
        any_number: Whether prices may have a plus sign or an exponent, or omit digits on one side of the decimal point.
    """

    time_formats: tuple[str, ...] = ()
    day_formats: tuple[str, ...] = ()
    missing_marks: tuple[str, ...] = ()
    any_number: bool = False

    def reading(self, col_name: str) -> Column:
        """Normalize a sale line's string column to the standard format, or return null if it cannot be parsed."""
        text = F.col(col_name)
        if col_name == "sold_at":
            return _parse_with_formats(
                text, parse_time(text), self.time_formats, "timestamp_ntz"
            )
        if col_name == "day_date":
            return _parse_with_formats(text, parse_day(text), self.day_formats, "date")
        if col_name == "price" and self.any_number:
            return F.when(matches(text, _NUMBER_PATTERN), to_plain_decimal(text))
        return (
            F.when(parse_price(text).isNotNull(), text) if col_name == "price" else text
        )

    def standard_fields(self) -> dict[str, Column]:
        """Return a normalizing expression for each column this notation affects. Unparseable values are unchanged."""
        format_options = {
            "sold_at": self.time_formats,
            "day_date": self.day_formats,
            "price": self.any_number,
        }
        fields = {
            name: F.coalesce(self.reading(name), name)
            for name in format_options
            if format_options[name]
        }
        if self.missing_marks:
            null_tokens = self.missing_marks
            fields = {
                name: F.when(
                    ~F.col(name).isin(*null_tokens), fields.get(name, F.col(name))
                )
                for name in HEADERS
            }
        return fields


# Formats commonly found in exports from spreadsheets, databases and numerical libraries.
COMMON_NOTATION = Notation(
    time_formats=("yyyy-MM-dd'T'HH:mm:ss", "dd/MM/yyyy HH:mm", "HH:mm:ss yyyy-MM-dd"),
    day_formats=("dd/MM/yyyy",),
    missing_marks=(
        *(
            "NA",
            "N/A",
            "n/a",
            "#N/A",
            "#N/A N/A",
            "#NA",
            "<NA>",
            "NULL",
            "null",
            "None",
        ),
        *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
    ),
    any_number=True,
)


def to_plain_decimal(number: Column) -> Column:
    """Format a number or numeric string as the shortest exact decimal with digits on both sides of the point.

    Non-numeric strings are returned unchanged.
    """
    text = number.cast("string")
    sign, int_part, frac_part, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    shift = F.zeroifnull(exponent.try_cast("int"))
    zeros = F.repeat(F.lit("0"), F.abs(shift) + 1)
    digits = F.concat(zeros, int_part, frac_part, zeros)
    point_pos = F.length(zeros) + F.length(int_part) + shift
    padded = F.concat(
        sign, F.left(digits, point_pos), F.lit("."), F.substr(digits, point_pos + 1)
    )
    trimmed = F.regexp_replace(
        padded, r"\A\+|\A-(?=[0.]*\z)|(?<![0-9.])0+(?=[0-9])|(?<=[0-9])0+\z", ""
    )
    return F.when(
        matches(text, _PLAIN_DECIMAL_PATTERN) | ~matches(text, _NUMBER_PARTS_PATTERN),
        text,
    ).otherwise(trimmed)


def _parse_with_formats(
    text: Column, standard_value: Column, patterns: tuple[str, ...], data_type: str
) -> Column:
    candidates = [F.when(standard_value.isNotNull(), text)]
    for pattern in patterns:
        is_valid = F.year(F.try_to_timestamp(text, F.lit(pattern))).between(1, 9999)
        # Spark matches quoted literals case-insensitively, so enforce the exact case here.
        for literal in re.findall("'([^']+)'", pattern):
            is_valid &= text.contains(literal)
        candidates.append(
            F.when(
                is_valid,
                F.to_timestamp_ntz(text, F.lit(pattern)).cast(data_type).cast("string"),
            )
        )
    return F.coalesce(*candidates)
