"""Connected components of a graph with 64-bit integer node IDs.

Each task contracts its edges to a spanning forest of stars, so a dense component of n nodes needs about n edges instead
of n squared. Between iterations, edges are redirected to their root's root and repartitioned by node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.rows import with_join_hint

_EDGE_SCHEMA = "node long, root long"
_LINKS_IN_MEMORY = 1_000_000


def find_component_roots(adjacency_df: DataFrame) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node ID in its component.

    Input rows have a `node` and an array of `neighbours`. The output has no rows for the roots themselves.
    """
    edges = stage_to_parquet(
        adjacency_df.select("node", "neighbours").mapInArrow(
            _contract_edges, _EDGE_SCHEMA
        ),
        "links",
    )
    while not (
        non_star_nodes := stage_to_parquet(_find_non_star_nodes(edges), "tangled")
    ).isEmpty():
        joined = edges.join(with_join_hint(non_star_nodes), "root", "left")
        repartitioned = joined.select(
            "node", F.array(F.coalesce("least", "root")).alias("neighbours")
        ).repartition("node")
        edges = stage_to_parquet(
            repartitioned.sortWithinPartitions("node").mapInArrow(
                _contract_edges, _EDGE_SCHEMA
            ),
            "links",
        )
    return edges


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that point to a smaller node and have multiple edges, with their smallest neighbour as `least`."""
    endpoints = edges.select(
        F.col("node").alias("root"), F.col("root").alias("lesser")
    ).unionByName(edges.select("root"), allowMissingColumns=True)
    node_stats = endpoints.groupBy("root").agg(
        F.min("lesser").alias("least"), F.count("*").alias("n_links")
    )
    return node_stats.filter(F.col("least").isNotNull() & (F.col("n_links") > 1)).drop(
        "n_links"
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        nodes = np.repeat(
            batch["node"].to_numpy(), batch["neighbours"].value_lengths().to_numpy()
        )
        buffer.append(
            contract_to_stars(
                np.stack([nodes, batch["neighbours"].flatten().to_numpy()])
            )
        )
        n_buffered += buffer[-1].shape[1]
        if n_buffered >= _LINKS_IN_MEMORY:
            stars = contract_to_stars(np.hstack(buffer))
            # The last node's edges may continue in the next batch. Convergence requires contracting them together.
            is_last_node = stars[0] == batch["node"][-1].as_py()
            yield _edges_to_batch(stars.compress(~is_last_node, axis=1))
            buffer = [stars.compress(is_last_node, axis=1)]
            n_buffered = 0
    if buffer:
        yield _edges_to_batch(contract_to_stars(np.hstack(buffer)))


def _edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(edges), names=["node", "root"])


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]]).compress(
        parent != np.arange(len(nodes)), axis=1
    )
