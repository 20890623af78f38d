"""Column expressions for parsing CSV content stored in a string column.

`from_csv` requires a single schema for all rows, but schemas vary between input files. Spark's CSV parser also silently
accepts unclosed quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.parsing import matches

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = f'{_OPEN_QUOTED_FIELD_PATTERN}"'


def csv_lines(text: Column | str) -> Column:
    """Split file content on LF or CRLF, dropping empty lines and any leading byte order mark."""
    return F.array_remove(
        F.split(F.regexp_replace(text, r"\A\ufeff", ""), r"\r?\n"), ""
    )


def csv_records(text: Column | str) -> Column:
    """Split file content into records. Like `csv_lines`, but supports multiline quoted fields."""
    field_pattern = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"
    records = F.regexp_extract_all(
        F.regexp_replace(text, r"\A\ufeff", ""),
        F.lit(f"{field_pattern}(?:,{field_pattern})*+"),
        0,
    )
    return F.array_remove(records, "")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends in an unclosed quoted field. Quotes in the middle of a field are treated as literals."""
    return line.contains('"') & matches(
        line,
        rf'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}',
    )


def has_text_after_quotes(record: Column) -> Column:
    """Check whether a field has text after its closing quote, which happens when two unescaped quotes pair up."""
    return ~matches(
        F.concat(record, F.lit(",")), rf'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+),)*+'
    )


def csv_fields(line: Column) -> Column:
    """Split a line into fields. Fields may be double-quoted, with embedded quotes escaped by doubling."""
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(token: Column) -> Column:
    inner = token.substr(F.lit(2), F.length(token) - 2)
    return F.when(
        matches(token, _QUOTED_FIELD_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(token)
