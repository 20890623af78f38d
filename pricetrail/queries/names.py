"""Queries that match name variants of the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models.product_match import score_product_matches
from pricetrail.operators import name_variants
from pricetrail.operators.renames import detect_renames
from pricetrail.queries.defaults import resolve_output_folder
from pricetrail.sources.tables import read_lines, read_table


def name_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of item names that are likely spelling variants of the same product."""
    return name_variants.find_variant_pairs(read_lines(spark, data_dir))


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster item names by transitive fuzzy matches, with one canonical name per cluster."""
    return name_variants.cluster_name_variants(read_lines(spark, data_dir))


def item_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renames, where a name replaces a similarly spelled one and continues its price history."""
    return detect_renames(read_lines(spark, data_dir))


def same_product_matcher(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a product-matching model on reviewed name pairs and score every pair."""
    scores = score_product_matches(
        read_table(spark, data_dir, "name_reviews"), read_lines(spark, data_dir)
    )
    return scores.reported(resolve_output_folder(spark, out_dir))
