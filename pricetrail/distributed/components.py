"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases the
edge count, and it converges in far fewer iterations than the length of a long path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.scratch import materialize


def find_connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in an edge list to `root`, the minimum node of its component. Roots themselves are omitted."""
    edges_df = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize(edges_df.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        ((F.max("points_down") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return nodes_df.filter("tangled").isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["node"])
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        src_node.alias("node"), F.col("least").alias("root")
    ).distinct()
