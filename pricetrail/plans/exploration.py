"""Exploration job: profile a raw master file without parsing its dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.concurrency import run_concurrently
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.parsing import parse_price, present
from pricetrail.operators.ranking import rank_best_sellers, count_lines_by_item
from pricetrail.operators.selection import filter_by_items, filter_by_trading_day
from pricetrail.sinks.csv_reports import write_master_csv, write_ordered_csv
from pricetrail.sources.master_csv import MasterFile, read_master_text

_SUMMARY_HEADERS = {"section": "Section", "item": "Item", "line_count": "Lines"}


def explore(
    spark: SparkSession,
    source: str | MasterFile,
    out_dir: str,
    *,
    item: str,
    limit: float,
    day: date,
    watchlist: Sequence[str] | DataFrame,
    top_overall: int = 20,
    top_of_day: int = 50,
) -> DataFrame:
    """Write extracts for review, with all source columns, and return line counts per `section` and `item`.

    The sections are 'low_price' (lines of `item` priced below `limit`), 'top_all' and 'top_day' (best sellers overall
    and on `day`) and 'drilldown' (that day's lines for the items on `watchlist`).
    """
    raw_lines = read_master_text(spark, source, required=("Day_Date", "Item", "Price"))
    has_item = present(F.col("item")).isNotNull()
    low_price_lines = filter_by_items(raw_lines, item).filter(
        parse_price(F.col("price")) < limit
    )
    day_lines = filter_by_trading_day(raw_lines, day.isoformat())
    drilldown_lines = filter_by_items(day_lines.filter(has_item), watchlist)

    sections = {
        "low_price": count_lines_by_item(low_price_lines),
        "top_all": rank_best_sellers(raw_lines.filter(has_item), top_overall),
        "top_day": rank_best_sellers(day_lines.filter(has_item), top_of_day),
        "drilldown": count_lines_by_item(drilldown_lines),
    }
    extracts = {
        "Low_Price_Lines": low_price_lines,
        "Day_Lines": day_lines,
        "Drilldown_Lines": drilldown_lines,
    }
    summary, *_ = run_concurrently(
        spark,
        partial(_write_summary, sections, f"{out_dir}/Summary"),
        *(
            partial(write_master_csv, lines, f"{out_dir}/{name}")
            for name, lines in extracts.items()
        ),
    )
    return summary


def _write_summary(sections: dict[str, DataFrame], path: str) -> DataFrame:
    section_dfs = (
        df.select(F.lit(name).alias("section"), "item", "line_count")
        for name, df in sections.items()
    )
    summary = materialize(reduce(DataFrame.unionByName, section_dfs))
    write_ordered_csv(
        summary, path, ["section", F.desc("line_count"), "item"], _SUMMARY_HEADERS
    )
    return summary
