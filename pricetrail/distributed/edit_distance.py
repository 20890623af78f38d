"""Exact edit-distance self-join that avoids an all-pairs comparison.

Each text is split into 3k segments. k edits affect at most k of them, so two similar texts match outside some
combination of k masked segments. Each combination is hashed into a signature, and only texts that share a signature
are compared. The number of signatures per text does not depend on its length.

Many texts can share a signature without being similar enough, for example when they differ only in one word. Such an
oversized bucket is not expanded into pairs. Instead, the same step is repeated on just the masked segments, which are
a third as long, until the buckets are small or the remaining text is too short to split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.joins import LookupTable, lookup_join
from pricetrail.distributed.scratch import materialize
from pricetrail.distributed.sizing import get_task_count
from pricetrail.functions.literals import typed_literal

_SEGMENTS_PER_EDIT = 3
_BUCKET_KEYS = ["bucket", "family"]

_Layout = tuple[tuple[int, ...], tuple[int, ...]]


def find_similar_pairs(
    texts_df: DataFrame, max_edits: int, max_bucket_size: int = 128
) -> DataFrame:
    """Find all pairs of distinct texts in the same `family` that are at most `max_edits` code point edits apart.

    Args:
        texts_df: Distinct rows of `family` and `text`. Scanned multiple times.
        max_edits: The maximum Levenshtein distance. Must be at least 1.
        max_bucket_size: Buckets with more texts than this are split further. Does not affect the result.

    Returns:
        Columns `text_a`, `text_b` and `edits`, with `text_a` before `text_b` in code point order.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    shorter_df = longer_df = texts_df.select(
        F.lit(0).alias("bucket"), "family", "text", F.col("text").alias("rest")
    )
    is_unresolved = F.col("other").isNull()
    is_similar = (F.col("text") != F.col("other.text")) & (
        F.levenshtein("rest", "other.rest", max_edits) >= 0
    )
    match_dfs = []
    while True:
        shorter_df = _signatures(shorter_df, _generate_layouts(max_edits, slack=0))
        sizes_df = (
            shorter_df.filter(F.length("rest") > max_edits)
            .groupBy(*_BUCKET_KEYS)
            .count()
        )
        oversized = LookupTable(
            sizes_df.filter(F.col("count") > max_bucket_size).select(*_BUCKET_KEYS),
            _BUCKET_KEYS,
        )
        # Each oversized bucket gets one null placeholder row. Texts that join to it are deferred to the next iteration.
        index_df = oversized.join(shorter_df, "left_anti").select(
            *_BUCKET_KEYS, F.struct("text", "rest").alias("other")
        )
        index_df = index_df.unionByName(oversized.table, allowMissingColumns=True)
        joined_df = lookup_join(
            _signatures(longer_df, _generate_layouts(max_edits, slack=max_edits)),
            index_df,
            _BUCKET_KEYS,
        )
        joined_df = materialize(joined_df.filter(is_unresolved | is_similar))
        match_dfs.append(joined_df.filter(~is_unresolved))
        if oversized.table.isEmpty():
            break
        shorter_df = materialize(oversized.join(shorter_df, "left_semi"))
        longer_df = joined_df.filter(is_unresolved).drop("other").distinct()

    pair_cols = [
        F.least("text", "other.text").alias("text_a"),
        F.greatest("text", "other.text").alias("text_b"),
    ]
    pairs_df = reduce(DataFrame.unionByName, match_dfs).select(*pair_cols).distinct()
    return pairs_df.withColumn(
        "edits", F.levenshtein("text_a", "text_b", max_edits)
    ).filter(F.col("edits") > 0)


def _generate_layouts(num_masked: int, slack: int) -> list[_Layout]:
    """List every combination of masked segments and length deltas that fits in `slack` edits with a net delta >= 0."""
    all_deltas = product(range(-slack, slack + 1), repeat=num_masked)
    valid_deltas = [
        deltas
        for deltas in all_deltas
        if sum(deltas) >= 0 and sum(map(abs, deltas)) <= slack
    ]
    return list(
        product(
            combinations(range(_SEGMENTS_PER_EDIT * num_masked), num_masked),
            valid_deltas,
        )
    )


def _signatures(df: DataFrame, layouts: Sequence[_Layout]) -> DataFrame:
    """Apply each layout to `rest`, hashing unmasked segments into `bucket` and keeping masked ones as the new `rest`.

    Segments are defined on the shorter text of a pair, whose length is derived from the layout's length deltas.
    """
    num_masked = len(layouts[0][0])
    remainder = F.col("rest")
    masked = F.col("layout")[0]
    deltas = F.col("layout")[1]
    base_length = F.col("size")

    def get_offset(segment: Column, num_deltas: int) -> Column:
        base_offset = F.call_function(
            "div", segment * base_length, F.lit(_SEGMENTS_PER_EDIT * num_masked)
        ).cast("int")
        return sum((deltas[i] for i in range(num_deltas)), base_offset)

    offsets = {
        f"cut_{i}_{end}": get_offset(masked[i] + end, i + end)
        for i in range(num_masked)
        for end in (0, 1)
    }
    spans = list(pairwise([F.lit(0), *map(F.col, offsets), F.col("length")]))
    substrings = [remainder.substr(start + 1, stop - start) for start, stop in spans]
    bucket = F.xxhash64("bucket", base_length, masked, *substrings[::2])
    return (
        df.repartition(get_task_count(df.sparkSession), "text")
        .withColumn("length", F.length(remainder))
        .withColumn(
            "layout", F.explode(typed_literal(layouts, "array<array<array<int>>>"))
        )
        .withColumn("size", F.col("length") - sum(deltas[i] for i in range(num_masked)))
        .withColumns(offsets)
        .filter(
            F.least(base_length, *(stop - start for start, stop in spans[1::2])) >= 0
        )
        .select(
            bucket.alias("bucket"),
            "family",
            "text",
            F.concat(*substrings[1::2]).alias("rest"),
        )
    )
