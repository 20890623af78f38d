"""Fuzzy matching of item names by their normalised form (`core`). Names with different digits never match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.components import find_connected_components
from pricetrail.distributed.edit_distance import find_similar_pairs
from pricetrail.distributed.joins import LookupTable, lookup_join, with_group_aggregates
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.names import extract_digits, name_core
from pricetrail.functions.sales import BOTTLE, most_frequent
from pricetrail.operators.ranking import count_lines_by_item


def find_variant_pairs(lines: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all name pairs whose cores are within edit distance `max_edits`, with each name's line count."""
    name_lookup = LookupTable(
        _count_spellings(lines).filter(F.col("core") != ""), ["core"]
    )
    cores = get_distinct_cores(name_lookup.table)
    self_pairs = cores.select(
        F.col("text").alias("text_a"),
        F.col("text").alias("text_b"),
        F.lit(0).alias("edits"),
    )
    core_pairs = (
        find_similar_pairs(cores, max_edits)
        .unionByName(self_pairs)
        .withColumnRenamed("text_a", "core")
    )

    name = F.struct("item", "line_count")
    other_name = F.col("other")
    left_matches = lookup_join(name_lookup.table, core_pairs, ["core"])
    name_pairs = name_lookup.join(
        left_matches.select(name.alias("other"), F.col("text_b").alias("core"), "edits")
    )
    name_a = F.least(name, other_name)
    name_b = F.greatest(name, other_name)
    return name_pairs.filter((F.col("edits") > 0) | (other_name < name)).select(
        name_a["item"].alias("item_a"),
        name_b["item"].alias("item_b"),
        "edits",
        name_a["line_count"].alias("lines_a"),
        name_b["line_count"].alias("lines_b"),
    )


def cluster_name_variants(lines: DataFrame, max_edits: int = 1) -> DataFrame:
    """Cluster similar names into connected components, using each cluster's most frequent name as `standard_item`."""
    names = _count_spellings(lines)
    has_core = F.col("core") != ""
    components = find_connected_components(
        find_similar_pairs(get_distinct_cores(names.filter(has_core)), max_edits),
        "text_a",
        "text_b",
    )
    # A name without alphanumeric characters is its own cluster key, which cannot collide with a core.
    cluster_key = F.when(has_core, F.coalesce("root", "core")).otherwise(F.col("item"))
    clustered = lookup_join(
        names, components.withColumnRenamed("node", "core"), ["core"], "left"
    ).withColumn("group", cluster_key)
    aggregates = {
        "standard_item": most_frequent("item"),
        "group_names": F.count("*"),
        "group_lines": F.sum("line_count"),
    }
    return with_group_aggregates(clustered, ["group"], **aggregates).select(
        "item", *aggregates
    )


def standardise_item_names(lines: DataFrame, tag: str = BOTTLE) -> DataFrame:
    """Return lines whose core contains `tag` (case-insensitive), renamed to that core's most frequent spelling."""
    spellings = _count_spellings(lines).filter(
        F.col("core").contains(name_core(F.lit(tag)))
    )
    canonical_names = with_group_aggregates(
        spellings, ["core"], standard=most_frequent("item")
    ).select("item", "standard")
    return (
        lookup_join(lines, canonical_names, ["item"])
        .withColumn("item", F.col("standard"))
        .select(*lines.columns)
    )


def get_distinct_cores(names: DataFrame) -> DataFrame:
    """Return distinct cores as `text` for `find_similar_pairs`, with their digits as the blocking key `family`."""
    return materialize(
        names.select(
            extract_digits("core").alias("family"), F.col("core").alias("text")
        ).distinct()
    )


def _count_spellings(lines: DataFrame) -> DataFrame:
    # Materialized so that filters on the core run once per name, instead of being pushed down to every line.
    return materialize(count_lines_by_item(lines).withColumn("core", name_core("item")))
