"""Command-line interface."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from pricetrail.distributed.scratch import temporary_scratch
from pricetrail.functions.notation import COMMON_NOTATION, Notation
from pricetrail.functions.sales import BOTTLE
from pricetrail.plans.change_logs import publish_change_logs
from pricetrail.plans.exploration import explore
from pricetrail.plans.ingest import validate_deliveries, standardise_master
from pricetrail.plans.item_report import publish_item_report
from pricetrail.plans.price_reports import publish_price_reports
from pricetrail.plans.report_archive import load_report_archive
from pricetrail.queries.index import all_queries
from pricetrail.session import build_session
from pricetrail.sinks.parquet import write_table
from pricetrail.sources.deliveries import read_delivery_folder
from pricetrail.sources.master_csv import MasterFile, SourceError, read_master_lines


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        with temporary_scratch(spark):
            options.run(spark, options)
    except SourceError as error:
        print(f"Nothing was written: {error}", file=sys.stderr)
        return 1
    return 0


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Write a price report per tagged item, an item list and a combined history."""
    publish_price_reports(
        spark, _build_master_file(options), options.out_dir, options.tag
    )


def _run_change_logs(spark: SparkSession, options: Namespace) -> None:
    """Write each item's timestamped price changes, ignoring house tables and credit."""
    publish_change_logs(
        spark, _build_master_file(options), options.item, options.out_dir
    )


def _item(spark: SparkSession, options: Namespace) -> None:
    """Write one item's daily price series and its matrix of days by prices."""
    publish_item_report(
        read_master_lines(spark, _build_master_file(options)),
        options.item,
        options.out_dir,
    )


def _run_explore(spark: SparkSession, options: Namespace) -> None:
    """Write an item's low-price lines, one day's lines, the best sellers and some items' lines of that day."""
    filters = {"item": options.item, "limit": options.below, "day": options.day}
    explore(
        spark,
        _build_master_file(options),
        options.out_dir,
        watchlist=options.watch or [options.item],
        **filters,
    )


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Turn a master CSV into the till_lines table of a new data folder, for use with `query`."""
    read_master_lines(spark, _build_master_file(options)).write.parquet(
        f"{options.out_dir}/till_lines.parquet"
    )


def _run_standardise(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a master CSV in the standard notation, with a log of every repair and unreadable value."""
    standardise_master(
        spark,
        options.source,
        options.out_dir,
        _build_master_file(options).notation,
        options.multiline,
    )


def _run_load_archive(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of earlier CSV reports into one history table."""
    load_report_archive(spark, [options.source], options.out_dir)


def _run_screen(spark: SparkSession, options: Namespace) -> None:
    """Check a folder of delivered till files, load the sound ones and set the others aside."""
    validate_deliveries(
        read_delivery_folder(spark, options.source), options.out_dir
    ).groupBy("verdict").count().show()


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a data folder. Its result goes to <name>.parquet, next to any files it writes."""
    query = all_queries()[options.name]
    kwargs = (
        {"out_dir": options.out_dir}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    write_table(
        query(spark, options.source, **kwargs),
        options.out_dir,
        f"{options.name}.parquet",
    ).show(truncate=40)


def _build_master_file(options: Namespace) -> MasterFile:
    defaults = COMMON_NOTATION if options.lenient else Notation()
    notation = Notation(
        time_formats=(*options.time_format, *defaults.time_formats),
        day_formats=(*options.day_format, *defaults.day_formats),
        missing_marks=(*options.missing, *defaults.missing_marks),
        any_number=options.any_number or defaults.any_number,
    )
    return MasterFile(options.source, notation, options.multiline)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pricetrail",
        description="Price histories and reports from point-of-sale lines.",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], source_help: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("out_dir", help="the folder for the outputs")
        subparser.set_defaults(run=handler)
        return subparser

    def add_csv_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(
            name, handler, "the master CSV: a file, a folder of parts or a pattern"
        )
        format_group = subparser.add_argument_group("how the source is written")
        format_group.add_argument(
            "--time-format", nargs="+", default=(), help="other patterns of Date"
        )
        format_group.add_argument(
            "--day-format", nargs="+", default=(), help="other patterns of Day_Date"
        )
        format_group.add_argument(
            "--missing",
            nargs="+",
            default=(),
            help="other texts that stand for a missing value",
        )
        format_group.add_argument(
            "--any-number",
            action="store_true",
            help="accept prices such as .5, +5. and 1e3",
        )
        format_group.add_argument(
            "--lenient",
            action="store_true",
            help="accept all common formats, marks and numbers",
        )
        format_group.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
        return subparser

    add_csv_command("publish", _run_publish).add_argument(
        "--tag", default=BOTTLE, help="text that item names contain"
    )
    add_csv_command("change-logs", _run_change_logs).add_argument(
        "--item", nargs="+", help="default: all bottles"
    )
    add_csv_command("item", _item).add_argument(
        "--item", required=True, help="the exact name"
    )
    explore_parser = add_csv_command("explore", _run_explore)
    explore_parser.add_argument(
        "--item", required=True, help="the item whose low prices to find"
    )
    explore_parser.add_argument(
        "--below", required=True, type=float, help="the price under which a sale is low"
    )
    explore_parser.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="the trading day, as yyyy-MM-dd",
    )
    explore_parser.add_argument(
        "--watch",
        nargs="+",
        help="the items whose lines of that day to write; default: --item",
    )
    add_csv_command("import", _run_import)
    add_csv_command("standardise", _run_standardise)
    add_command("load-archive", _run_load_archive, "the folder of reports")
    add_command("screen", _run_screen, "the folder of CSV files")
    query_parser = add_command("query", _run_query, "the data folder")
    query_parser.add_argument(
        "--name",
        required=True,
        choices=all_queries(),
        metavar="NAME",
        help="see `list`",
    )
    return parser
