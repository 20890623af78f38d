"""Detect item renames and build a continuous price history across them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.components import find_connected_components
from pricetrail.distributed.edit_distance import find_similar_pairs
from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.ordered import with_window_measures, forward_fill
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import hours_interval, sale_date
from pricetrail.functions.names import name_core
from pricetrail.operators.history import build_price_intervals
from pricetrail.operators.name_variants import get_distinct_cores
from pricetrail.operators.period import origin_date
from pricetrail.operators.selection import filter_has_item


def detect_renames(
    lines: DataFrame, max_gap_days: int = 30, max_edits: int = 2
) -> DataFrame:
    """Find item names that replaced a similar name, splitting the product's price history in two.

    A name is a candidate successor if its first sale follows the other name's last sale within `max_gap_days`. Only
    mutual nearest matches in time are linked, with ties broken by code point order, so each name has at most one
    successor and one predecessor.
    """
    renamed_on = sale_date("first")
    gap_days = F.datediff(renamed_on, sale_date("old_last"))
    links = _find_rename_links(lines, max_gap_days, max_edits)
    return links.select(
        "item",
        "old_item",
        "edits",
        renamed_on.alias("renamed_on"),
        gap_days.alias("gap_days"),
    )


def build_history_across_renames(
    lines: DataFrame, max_gap_days: int = 30, max_edits: int = 2
) -> DataFrame:
    """Build one price history per rename chain, under its latest name. `sold_as` is the name at a version's start."""
    links = materialize(
        _find_rename_links(lines, max_gap_days, max_edits).select("item", "old_item")
    )
    components = find_connected_components(links, "item", "old_item")
    chains = components.unionByName(
        components.select(F.col("root").alias("node"), "root").distinct()
    )
    latest_names = chains.join(
        links, F.col("node") == F.col("old_item"), "left_anti"
    ).toDF("last_name", "root")
    name_mapping = lookup_join(chains, latest_names, ["root"]).select(
        F.col("node").alias("sold_as"), "last_name"
    )
    sales = filter_has_item(lines).select(
        "line_id", "sold_at", "price", F.col("item").alias("sold_as")
    )
    renamed_sales = lookup_join(sales, name_mapping, ["sold_as"], "left").withColumn(
        "item", F.coalesce("last_name", "sold_as")
    )
    intervals = build_price_intervals(
        renamed_sales, origin_date(lines), carrying=["sold_as"]
    )
    return intervals.select(
        "item", "version_no", "sold_as", "price", "valid_from", "valid_to"
    )


def _find_rename_links(
    lines: DataFrame, max_gap_days: int, max_edits: int
) -> DataFrame:
    """Link names using as-of joins on equal or similar cores, which avoids generating all pairs of spellings."""
    spans = (
        filter_has_item(lines)
        .groupBy("item")
        .agg(F.min("sold_at").alias("first"), F.max("sold_at").alias("last"))
    )
    spans = materialize(spans.withColumn("core", name_core("item"))).filter(
        "core != '' AND first IS NOT NULL"
    )
    cores = get_distinct_cores(spans)
    similar_pairs = materialize(find_similar_pairs(cores, max_edits))
    self_pairs = cores.select("text", F.col("text").alias("near"), F.lit(0))
    core_pairs = (
        similar_pairs.union(similar_pairs.select("text_b", "text_a", "edits"))
        .union(self_pairs)
        .toDF("core", "near", "edits")
    )
    probes = materialize(
        lookup_join(spans, core_pairs, ["core"])
        .drop("core")
        .withColumnRenamed("near", "core")
    )

    predecessors = _find_nearest_name(probes, spans, "first", "last", 1).toDF(
        "item", "first", "old_item", "old_last", "edits"
    )
    successors = _find_nearest_name(probes, spans, "last", "first", -1).toDF(
        "old_item", "old_last", "item", "first", "edits"
    )
    mutual_matches = predecessors.join(successors, ["item", "old_item"], "left_semi")
    return mutual_matches.filter(
        F.col("first") - F.col("old_last") <= hours_interval(24 * max_gap_days)
    )


def _find_nearest_name(
    probes: DataFrame,
    spans: DataFrame,
    probe_time_col: str,
    target_time_col: str,
    direction: int,
) -> DataFrame:
    """Find the name whose `target_time_col` is nearest before each `probe_time_col`, or after it for `direction` -1."""
    probe_events = probes.select(
        "core",
        "item",
        "edits",
        F.col(probe_time_col).alias("time"),
        F.lit(False).alias("is_target"),
    )
    target_events = spans.groupBy("core", F.col(target_time_col).alias("time")).agg(
        F.min("item").alias("item")
    )
    events = probe_events.unionByName(
        target_events.withColumn("is_target", F.lit(True)), allowMissingColumns=True
    )
    sort_key = (
        F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("time")
        )
        * direction
    )
    # Probes sort before targets at equal timestamps, so they only match targets with a strictly smaller sort key.
    event_blocks = WindowBlocks.plan(
        events.withColumn("clock", sort_key), ["core"], ["clock", "is_target", "item"]
    )
    target = F.when(
        F.col("is_target"),
        F.struct((-F.col("clock")).alias("distance"), "item", "time"),
    )
    matches = with_window_measures(event_blocks, seen=forward_fill(target)).filter(
        "NOT is_target AND seen IS NOT NULL"
    )
    best_matches = matches.groupBy("item", "time").agg(
        F.min(F.struct("seen", "edits")).alias("best")
    )
    return best_matches.select(
        "item", "time", "best.seen.item", "best.seen.time", "best.edits"
    )
