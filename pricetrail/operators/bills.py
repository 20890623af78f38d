"""Duplicate export detection and basket analysis. Tills export no bill ID, so lines are grouped by table and time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.joins import lookup_join, with_group_aggregates
from pricetrail.distributed.ordered import (
    with_window_measures,
    forward_fill,
    row_number,
    lag,
)
from pricetrail.distributed.scratch import materialize, stage_to_parquet
from pricetrail.distributed.sizing import (
    get_partition_count,
    repartition_for_aggregation,
)
from pricetrail.functions.parsing import HEADERS
from pricetrail.functions.sales import price_or_null

# Up to this many items, counting all subsets is cheaper than a lookup to prune the infrequent ones.
_SHORT_TAIL_LENGTH = 4


def find_duplicate_exports(lines: DataFrame) -> DataFrame:
    """Return the lines to void because their round was already exported, each with the `kept_line_id` it duplicates.

    A round is a maximal run of a table's timestamped lines, in arrival order, with the same time and payment. A round
    made of a repeated sequence is split into its shortest repeats, unless all its lines are identical, which indicates
    a repeat order. A round is a duplicate export if it matches an earlier one line by line. Rounds are compared using
    aggregates of their lines, so no round has to be collected in one place, regardless of its size.
    """
    rounds = _split_into_repeats(_assign_rounds(lines))
    digest = (
        F.bit_xor(F.xxhash64(F.lit(seed), "offset", "content")) for seed in (1, 2)
    )
    fingerprinted = with_group_aggregates(
        rounds, ["round", "repeat"], sequence=F.struct(F.count("*"), *digest)
    )
    matched = with_group_aggregates(
        fingerprinted, ["sequence", "offset", "content"], kept_line_id=F.min("line_id")
    )
    duplicates = matched.filter(F.col("line_id") != F.col("kept_line_id"))
    return duplicates.select("line_id", "table_no", "sold_at", "item", "kept_line_id")


def find_items_ordered_together(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return an association rule for each `item` of every multi-item set found in at least `min_orders` orders.

    `with_items` is the antecedent: the other items in the set. `confidence` is the share of orders with the antecedent
    that also contain the item, and `lift` is the confidence divided by the item's share of all orders.
    """
    order_keys = ["table_no", "sold_at"]
    grouped_lines = repartition_for_aggregation(
        lines.select(*order_keys, "item").dropna(), order_keys
    ).groupBy(*order_keys)
    baskets = grouped_lines.agg(F.sort_array(F.collect_set("item")).alias("tail"))
    orders = _stage_branches(
        baskets.select(F.array().cast("array<string>").alias("prefix"), "tail")
    )
    num_orders = orders.count()
    itemsets = _mine_frequent_itemsets(orders, min_orders)

    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "item", F.explode("items")
    )
    rules = exploded.select(
        "item", F.array_except("items", F.array("item")).alias("with_items"), "freq"
    )
    antecedents = itemsets.toDF("with_items", "premise_orders")
    item_counts = (
        itemsets.filter(F.size("items") == 1)
        .select(F.col("items")[0], "freq")
        .toDF("item", "item_orders")
    )
    confidence = F.col("freq") / F.col("premise_orders")
    return lookup_join(
        lookup_join(rules, antecedents, ["with_items"]), item_counts, ["item"]
    ).select(
        "item",
        "with_items",
        F.col("freq").alias("order_count"),
        confidence.alias("confidence"),
        (confidence / (F.col("item_orders") / num_orders)).alias("lift"),
    )


def _mine_frequent_itemsets(branches: DataFrame, min_orders: int) -> DataFrame:
    """Return the sorted `items` and `freq` of every itemset in at least `min_orders` orders, including singletons.

    Itemsets grow by one item per pass until none is frequent. A branch is a `prefix` of items from one order plus the
    `tail` of later items that can extend it. Each order starts as one branch with an empty prefix.
    """
    levels = []
    while True:
        extended = branches.withColumn("item", F.explode("tail")).withColumn(
            "items", F.concat("prefix", F.array("item"))
        )
        # Single items have low enough cardinality for partial aggregation, but most larger itemsets occur only once.
        candidates = (
            repartition_for_aggregation(extended.select("items"), ["items"])
            if levels
            else extended
        )
        counts = candidates.groupBy("items").agg(F.count("*").alias("freq"))
        levels.append(
            frequent := stage_to_parquet(
                counts.filter(F.col("freq") >= min_orders), "frequent"
            )
        )
        if frequent.isEmpty():
            return reduce(DataFrame.union, levels)
        has_short_tail = F.size("tail") <= _SHORT_TAIL_LENGTH
        active_branches = branches.filter(has_short_tail).select("prefix", "tail")
        if not branches.filter(~has_short_tail).isEmpty():
            frequent_extensions = lookup_join(
                extended.filter(~has_short_tail).select("branch", "items"),
                frequent,
                ["items"],
                "left_semi",
            )
            regrouped = frequent_extensions.groupBy(
                "branch", F.slice("items", 1, len(levels) - 1).alias("prefix")
            )
            pruned = regrouped.agg(
                F.sort_array(F.collect_list(F.element_at("items", -1))).alias("tail")
            )
            active_branches = active_branches.unionByName(pruned.drop("branch"))
        branches = _stage_branches(_expand_branches(active_branches))


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Emit a branch per tail item except the last, appending it to the prefix and keeping later items as the tail."""
    tail_size = F.size("tail")
    exploded = branches.filter(tail_size > 1).select(
        "*", F.posexplode(F.slice("tail", 1, tail_size - 1)).alias("at", "item")
    )
    prefix = F.concat("prefix", F.array("item"))
    tail = F.slice("tail", F.col("at") + 2, tail_size)
    return exploded.select(prefix.alias("prefix"), tail.alias("tail"))


def _stage_branches(branches: DataFrame) -> DataFrame:
    return stage_to_parquet(
        branches.withColumn("branch", F.monotonically_increasing_id()), "branches"
    )


def _assign_rounds(lines: DataFrame) -> DataFrame:
    """Return timestamped lines with their serialized `content`, their `round` and their zero-based `offset` in it.

    Only lines matching `_find_duplicate_candidates` are kept and serialized.
    """
    # Adding zero normalizes -0.0 to 0.0.
    timestamped = lines.filter(F.col("sold_at").isNotNull()).withColumn(
        "price", price_or_null() + 0.0
    )
    sales = timestamped.select("line_id", *HEADERS)
    line_struct = F.struct(*HEADERS)
    with_previous = with_window_measures(
        WindowBlocks.plan(sales, ["table_no"], ["line_id"]), before=lag(line_struct)
    )
    is_round_start = ~F.struct("sold_at", "payment").eqNullSafe(
        F.struct("before.sold_at", "before.payment")
    )
    flags = {
        "opens": is_round_start,
        "varies": ~is_round_start & ~line_struct.eqNullSafe(F.col("before")),
    }
    flagged = stage_to_parquet(
        with_previous.withColumns(flags).drop("before"), "rounds"
    )
    flagged = flagged.withColumn(
        "occasion", F.xxhash64("table_no", "sold_at", "payment")
    )
    candidates = stage_to_parquet(
        lookup_join(
            flagged, _find_duplicate_candidates(flagged), ["occasion"], "left_semi"
        ),
        "suspects",
    )

    numbered = materialize(
        with_window_measures(
            WindowBlocks.plan(candidates, ["table_no"], ["line_id"]),
            number=row_number(),
        )
    )
    round_start = F.when(F.col("opens"), F.struct("line_id", "number"))
    with_round_start = with_window_measures(
        WindowBlocks.plan(numbered, ["table_no"], ["line_id"]),
        opening=forward_fill(round_start),
    )
    round_cols = {
        "content": F.to_json(
            F.array(*(F.col(name).cast("string") for name in HEADERS))
        ),
        "round": F.col("opening.line_id"),
        "offset": F.col("number") - F.col("opening.number"),
    }
    return materialize(
        with_round_start.withColumns(round_cols).select(
            "line_id", "table_no", "sold_at", "item", *round_cols
        )
    )


def _find_duplicate_candidates(flagged: DataFrame) -> DataFrame:
    """Return each `occasion` (a hash of table, time and payment) that may contain a duplicate export.

    A candidate has either multiple rounds and a duplicated line, or one round of differing lines that all occur at
    least twice. Hash collisions can only add false positives.
    """
    hashed = flagged.select(
        "occasion", F.hash(*HEADERS).alias("line"), "opens", "varies"
    )
    grouped_lines = repartition_for_aggregation(hashed, ["occasion"]).groupBy(
        "occasion", "line"
    )
    counts = grouped_lines.agg(
        F.count("*").alias("copies"),
        F.count_if("opens").alias("rounds"),
        F.bool_or("varies").alias("mixed"),
    )
    across_rounds = (F.sum("rounds") > 1) & (F.max("copies") > 1)
    within_round = F.bool_or("mixed") & (F.min("copies") > 1)
    classified = counts.groupBy("occasion").agg(
        (across_rounds | within_round).alias("is_suspect")
    )
    return classified.filter("is_suspect").select("occasion")


def _split_into_repeats(rounds: DataFrame) -> DataFrame:
    """Add `repeat`, the index of a line's repetition within its round, and make `offset` relative to it."""
    size = F.col("size")
    copies = F.col("copies")
    period = F.col("period")
    counts = rounds.groupBy("round", "content").count().groupBy("round")
    candidate_rounds = counts.agg(
        F.sum("count").alias("size"), F.min("count").alias("copies")
    ).filter(copies.between(2, size - 1))
    # Every line occurs at least once per repeat, so the number of repeats divides the count of the rarest line.
    candidate_splits = candidate_rounds.withColumn(
        "repeats", F.explode(_divisors(copies))
    ).filter("repeats > 1 AND size % repeats = 0")
    candidate_lines = lookup_join(
        rounds,
        candidate_splits.select("round", F.expr("size div repeats").alias("period")),
        ["round"],
    )
    variants = candidate_lines.select(
        "round", period, F.col("offset") % period, "content"
    ).distinct()
    valid_periods = (
        variants.groupBy("round", period).count().filter(F.col("count") == period)
    )
    with_period = lookup_join(
        rounds,
        valid_periods.groupBy("round").agg(F.min(period).alias("period")),
        ["round"],
        "left",
    )
    repeat = F.zeroifnull(F.expr("offset div period"))
    offset = F.coalesce(F.col("offset") % period, "offset")
    return with_period.withColumns({"repeat": repeat, "offset": offset}).drop("period")


def _divisors(number: Column) -> Column:
    small_divisors = F.filter(
        F.sequence(F.lit(1).cast("long"), F.floor(F.sqrt(number))),
        lambda factor: number % factor == 0,
    )
    return F.array_union(
        small_divisors,
        F.transform(
            small_divisors, lambda factor: F.call_function("div", number, factor)
        ),
    )
