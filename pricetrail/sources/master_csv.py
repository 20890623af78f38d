"""Read the master sales file: a CSV file with a header, or a folder of part files with the same header.

The source is split across tasks as plain text and parsed in a single pass, which also counts validation errors and
stages only the rows and columns the job needs. An invalid source is read again to report the first bad record.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.file_order import (
    with_file_order_row_number,
    text_position_columns,
)
from pricetrail.distributed.files import glob_exists, escape_glob
from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.ordered import (
    with_window_measures,
    lead,
    preceding_max,
    running_total,
)
from pricetrail.distributed.scratch import materialize, stage_to_parquet
from pricetrail.functions.csv_text import (
    csv_fields,
    ends_inside_quotes,
    has_text_after_quotes,
)
from pricetrail.functions.dates import sale_date
from pricetrail.functions.notation import Notation
from pricetrail.functions.parsing import (
    HEADERS,
    is_malformed,
    parse_time,
    parse_sale_columns,
)

REQUIRED_HEADERS = ("Date", "Day_Date", "Item", "Price")

_log = logging.getLogger(__name__)

_POSITION_COLUMNS = ("_file", "_split", "_row")


class SourceError(ValueError):
    """Raised when the input fails validation, before the job writes any output."""


@dataclass(frozen=True)
class MasterFile:
    """Location and format options of a master CSV. Passing a plain path instead uses the default options.

    Attributes:
        path: A file or folder. Treated as a glob pattern if the literal path does not exist.
        notation: The alternative formats, null markers and number formats used in the file.
        multiline: Whether quoted fields may contain line breaks. The file is still split across tasks.
        max_record_lines: The job fails if a quote stays open for more than this many lines.
    """

    path: str
    notation: Notation = Notation()
    multiline: bool = False
    max_record_lines: int = 100_000


def read_master_text(
    spark: SparkSession,
    source: str | MasterFile,
    required: Sequence[str] = REQUIRED_HEADERS,
    check_days: bool = False,
) -> DataFrame:
    """Read the master file as string columns, mapped by header name.

    An unclosed quote or a record with more fields than the header raises `SourceError`. Short records are padded with
    nulls. Sale columns that are not `required` are null when absent. With `check_days`, a malformed trading day also
    raises `SourceError`.

    Returns:
        `line_no` (the 1-based record number in file order), the six sale columns, then any extra columns.
    """
    return _ValidatedSource(spark, source, required).scan(
        lambda records: records, check_days
    )[0]


def read_master_lines(spark: SparkSession, source: str | MasterFile) -> DataFrame:
    """Read typed sale lines. A malformed trading day raises `SourceError`; a malformed sale time becomes null."""
    lines, _ = _ValidatedSource(spark, source).scan(_cast_fields, check_days=True)
    return lines.withColumnRenamed("line_no", "line_id")


def read_tagged_sales(
    spark: SparkSession, source: str | MasterFile, tag: str
) -> tuple[DataFrame, date | None]:
    """Like `read_master_lines`, but return only the history inputs: sales for `tag` and the file's first sale date."""

    def select_tagged_sales(records: DataFrame) -> DataFrame:
        return (
            _cast_fields(records)
            .filter(F.col("item").contains(tag))
            .drop("day_date", "table_no", "payment")
        )

    sales, first_sale_date = _ValidatedSource(spark, source).scan(
        select_tagged_sales, check_days=True
    )
    return sales.withColumnRenamed("line_no", "line_id"), first_sale_date


def require_readable(text_lines: DataFrame, column: str) -> None:
    """Raise `SourceError` if any value in `column` is present but malformed, even if the job does not use it."""
    malformed_df = text_lines.filter(is_malformed(column))
    count, first = malformed_df.agg(
        F.count("*"), F.min(F.struct("line_no", column))
    ).first()
    if count:
        raise SourceError(
            f"{count} malformed {HEADERS[column]} value(s); the first is {first[column]!r} in record {first.line_no}"
        )


class _ValidatedSource:
    """A master file whose header has been checked for the required columns."""

    def __init__(
        self,
        spark: SparkSession,
        source: str | MasterFile,
        required: Sequence[str] = REQUIRED_HEADERS,
    ):
        self._file = source if isinstance(source, MasterFile) else MasterFile(source)
        path = self._file.path
        if glob_exists(spark, escape_glob(path)):
            path = escape_glob(path)
        elif not glob_exists(spark, path):
            raise SourceError(f"{path} does not exist")
        # A carriage return inside quotes is data, so multiline files are split on line feeds only.
        self._text = spark.read.text(
            path, lineSep="\n" if self._file.multiline else None
        )
        header_row = self._text.filter(~_line_equals("")).first()
        self._header = (
            header_row.value.removeprefix("\N{BOM}").removesuffix("\r")
            if header_row
            else ""
        )
        if "\r" in self._header:
            raise SourceError("the lines of a multiline file must end with LF or CRLF")
        self._headers = next(csv.reader([self._header]))
        if missing_headers := [
            header for header in required if header not in self._headers
        ]:
            raise SourceError(
                f"the header lacks the column(s) {', '.join(missing_headers)}"
            )

    def scan(
        self, transform: Callable[[DataFrame], DataFrame], check_days: bool
    ) -> tuple[DataFrame, date | None]:
        """Validate all records, apply `transform`, then stage the result and number its rows.

        With `check_days`, also log warnings for malformed times and prices, and return the earliest sale date.
        """
        metrics = {"faults": F.count("_fault")}
        if check_days:
            metrics |= {
                name: F.count_if(is_malformed(name))
                for name in ("day_date", "sold_at", "price")
            }
            metrics["origin"] = sale_date(F.min(parse_time(F.col("sold_at"))))
        file_observation = Observation()
        record_observation = Observation()
        files_with_header = F.collect_set(
            F.when(_line_equals(self._header), F.col("_file"))
        )
        raw_df = self._raw_records()
        records = self._parsed(
            raw_df.observe(file_observation, F.size(files_with_header).alias("headed"))
        )
        observed_df = records.observe(
            record_observation,
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        staged_df = stage_to_parquet(transform(observed_df.drop("_fault")), "master")

        stats = record_observation.get
        if file_observation.get["headed"] < len(self._text.inputFiles()):
            self._require_one_header()
        if stats["faults"] or stats.get("day_date"):
            _raise_first_error(
                with_file_order_row_number(
                    stage_to_parquet(self._parsed(raw_df), "faulty-master"), "line_no"
                )
            )
        for name in ("sold_at", "price"):
            if stats.get(name):
                _log.warning(
                    "%d values of %s are unreadable and count as missing",
                    stats[name],
                    HEADERS[name],
                )
        columns = (
            _quoted_column(name)
            for name in staged_df.columns
            if name not in _POSITION_COLUMNS
        )
        return with_file_order_row_number(staged_df, "line_no").select(
            "line_no", *columns
        ), stats.get("origin")

    def _raw_records(self) -> DataFrame:
        """Return the raw `value` of every record, header and blank line, in file order within each partition."""
        lines = self._text.select("value", *text_position_columns())
        if (
            self._file.multiline
            and self._text.filter(ends_inside_quotes(F.col("value"))).count()
        ):
            return _merge_multiline_records(lines, self._file.max_record_lines)
        return lines

    def _parsed(self, raw_df: DataFrame) -> DataFrame:
        """Parse each record into string columns, with its file position and any validation error in `_fault`."""
        value = F.col("value")
        record = F.col("_record")
        fields = F.col("_fields")
        by_header = {
            header: F.nullif(F.get(fields, i), F.lit(""))
            for i, header in enumerate(self._headers)
        }
        columns = {
            name: by_header.pop(header, F.lit(None).cast("string"))
            for name, header in HEADERS.items()
        }
        for header, column in by_header.items():
            has_name_conflict = header.lower() in (
                "",
                "line_no",
                "_fault",
                *_POSITION_COLUMNS,
                *map(str.lower, columns),
            )
            columns[f"extra_{header}" if has_name_conflict else header] = column
        error = (
            F.when(
                ends_inside_quotes(record),
                "has a quote that does not close on its line; is the file multiline?",
            ).when(
                record.contains("\n") & has_text_after_quotes(record),
                "has a quote that closes in mid-field",
            )
            # An unquoted comma shifts all subsequent fields, so the record cannot be trusted.
            .when(
                F.size(fields) > len(self._headers), "has more fields than the header"
            )
        )
        without_cr = F.when(
            value.endswith("\r"), F.left(value, F.length(value) - 1)
        ).otherwise(value)
        return (
            raw_df.filter(~_line_equals("") & ~_line_equals(self._header))
            .withColumns(
                {"_row": F.monotonically_increasing_id(), "_record": without_cr}
            )
            .withColumn("_fields", csv_fields(record))
            .select(
                *(column.alias(name) for name, column in columns.items()),
                error.alias("_fault"),
                *_POSITION_COLUMNS,
            )
            .withColumns(self._file.notation.standard_fields())
        )

    def _require_one_header(self) -> None:
        files = self._text.filter(~_line_equals("")).groupBy(
            F.col("_metadata.file_path").alias("path")
        )
        if (
            bad_file := files.agg(F.bool_or(_line_equals(self._header)).alias("headed"))
            .filter("NOT headed")
            .first()
        ):
            raise SourceError(
                f"{bad_file.path} does not have the header {self._header}"
            )


def _merge_multiline_records(lines: DataFrame, max_lines: int) -> DataFrame:
    """Check that all quotes close, then merge each record's lines into one row in the file split of its first line."""
    staged_df = stage_to_parquet(lines, "master-lines").withColumn(
        "place", F.struct("_file", "_split")
    )
    numbered_df = with_file_order_row_number(staged_df, "line").select(
        "place.*", "line", "value"
    )
    spans = _find_multiline_spans(numbered_df)
    _require_closed_quotes(numbered_df, spans, max_lines)
    span_lines = spans.select(
        "first", F.explode(F.sequence("first", "last")).alias("line")
    )
    joined_df = lookup_join(numbered_df, span_lines, ["line"], "left")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line", "value")))["value"], "\n"
    )
    multiline_groups = joined_df.filter(F.col("first").isNotNull()).groupBy(
        "_file", "first"
    )
    merged_df = multiline_groups.agg(
        *(F.min(name).alias(name) for name in ("_split", "line")), text.alias("value")
    )
    records = joined_df.filter(F.col("first").isNull()).unionByName(merged_df)
    return records.repartition("_file", "_split").sortWithinPartitions("line")


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line of each multiline record. `last` is null if the file ends inside quotes.

    Whether a line ends inside quotes can depend on whether it starts inside them. Each line either sets the quote
    state, toggles it or leaves it unchanged. Only lines that set or toggle it are sorted, with their text dropped.
    """

    def plan_file_windows(df: DataFrame) -> WindowBlocks:
        return WindowBlocks.plan(materialize(df), ["_file"], ["line"])

    value = F.col("value")
    opens_quote = F.col("from_outside")
    stays_quoted = F.col("from_inside")
    quote_prefixed = F.concat(F.lit('"'), value)
    end_states = {
        "from_outside": ends_inside_quotes(value),
        "from_inside": ends_inside_quotes(quote_prefixed),
    }
    transitions = (
        lines.filter(value.contains('"'))
        .withColumns(end_states)
        .filter(opens_quote | ~stays_quoted)
    )
    transitions = transitions.select(
        "_file",
        "line",
        *end_states,
        (opens_quote != stays_quoted).cast("int").alias("flip"),
    )
    toggle_counts = with_window_measures(
        plan_file_windows(transitions), flips=running_total("flip")
    )
    reset = F.when(
        F.col("flip") == 0,
        F.struct("line", (opens_quote.cast("int") + F.col("flips")).alias("state")),
    )
    starts_quoted = (
        F.zeroifnull("settled.state") + F.col("flips") - F.col("flip")
    ) % 2 == 1
    states = with_window_measures(
        plan_file_windows(toggle_counts), settled=preceding_max(reset)
    ).withColumn("opens", ~starts_quoted)
    bounds = states.filter(
        F.when(F.col("opens"), opens_quote).otherwise(~stays_quoted)
    ).select("_file", "line", "opens")
    spans = with_window_measures(plan_file_windows(bounds), last=lead("line")).filter(
        "opens"
    )
    return materialize(spans.select("_file", F.col("line").alias("first"), "last"))


def _require_closed_quotes(lines: DataFrame, spans: DataFrame, max_lines: int) -> None:
    n_breaks = F.col("last") - F.col("first")
    if (
        unclosed := spans.filter(n_breaks.isNull() | (n_breaks >= max_lines))
        .orderBy("first")
        .first()
    ):
        path, line = unclosed["_file"], unclosed["first"]
        lines_before = lines.filter(
            (F.col("_file") == path) & (F.col("line") < line)
        ).count()
        breaks_before = (
            spans.filter((F.col("_file") == path) & (F.col("first") < line))
            .agg(F.sum(n_breaks))
            .first()[0]
        )
        record_no = lines_before - (breaks_before or 0)
        limit = f" within {max_lines} lines" if unclosed["last"] else ""
        raise SourceError(
            f"record {record_no} of {path} has a quote that does not close{limit}"
        )


def _raise_first_error(records: DataFrame) -> None:
    if (
        first := records.filter(F.col("_fault").isNotNull())
        .agg(F.min(F.struct("line_no", "_fault")))
        .first()[0]
    ):
        raise SourceError(f"record {first.line_no} {first['_fault']}")
    require_readable(records, "day_date")


def _cast_fields(records: DataFrame) -> DataFrame:
    return records.select(*parse_sale_columns(), *_POSITION_COLUMNS)


def _line_equals(text: str) -> Column:
    """Return whether a line equals `text`, ignoring a leading byte order mark and a trailing carriage return."""
    return F.col("value").isin(
        [prefix + text + suffix for prefix in ("", "\N{BOM}") for suffix in ("", "\r")]
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
