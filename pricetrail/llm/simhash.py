"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys.

Only fingerprints are shuffled to find the groups. They are deduplicated first, so any number of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from pricetrail.llm.batches import text_udf
from pricetrail.llm.clusters import find_component_roots
from pricetrail.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from pricetrail.llm.rows import join_on_key, with_join_hint, row_key
from pricetrail.llm.words import WHITESPACE_LOWERCASE_SPLIT_TABLE, Words

_SEED = 42
_BUCKET_KEYS = ["layout", "bucket"]
_SAMPLES_PER_TILE = 16


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle, and
    a text that is null or has no words has the fingerprint 0.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = 512,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum id in the group) for each input row.

    Groups are the connected components of fingerprints within a Hamming distance of `max_distance`. Empty texts form a
    group like any other. Rows with null ids are grouped too; a group of only such rows has a null `component_id`.
    Buckets with more than `tile_size` fingerprints are split across tasks. This does not affect the result.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, tile_size
    )
    joined = members.join(representatives, "root")
    return joined.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = 512,
) -> DataFrame:
    """Keep exactly one row, with the minimum id, per `find_near_duplicate_groups` group, even if it is duplicated."""
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, tile_size
    )
    key_counts = (
        members.join(representatives, "root")
        .groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys = stage_to_parquet(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1)), "surplus"
    )
    unique_docs = join_on_key(
        docs, row_key(), duplicate_keys.select("key").hint("merge"), "left_anti"
    )
    repeated_representatives = duplicate_keys.filter("leads").select("key")
    if repeated_representatives.isEmpty():
        return unique_docs
    exact_duplicates = join_on_key(
        docs, row_key(), with_join_hint(repeated_representatives), "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_size: int = 512
) -> DataFrame:
    """Map each value of a distinct `fingerprint` column to `root`, the minimum in its component. Roots are omitted."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {MAX_DISTANCE}, not {max_distance}"
        )
    skewed_buckets = _find_skewed_buckets(fingerprints, tile_size)
    tile_keys = [*_BUCKET_KEYS, "seeker_part", "resident_part"]
    probe_side = _assign_tiles(
        _with_bucket_keys(fingerprints, homes_only=False),
        skewed_buckets,
        "seeker_part",
        "resident_part",
    )
    index_side = _assign_tiles(
        _with_bucket_keys(fingerprints, homes_only=True),
        skewed_buckets,
        "resident_part",
        "seeker_part",
    )
    # Pack the index side into arrays of about `tile_size` so the join never produces a row per pair.
    packed = index_side.groupBy(*tile_keys).agg(
        F.collect_list("fingerprint").alias("residents")
    )

    def is_near_duplicate(candidate: Column) -> Column:
        return F.bit_count(candidate.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    candidates = probe_side.join(packed.hint("merge"), tile_keys)
    adjacency = candidates.select(
        F.col("fingerprint").alias("node"),
        F.filter("residents", is_near_duplicate).alias("neighbours"),
    )
    return find_component_roots(adjacency).withColumnRenamed("node", "fingerprint")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, fingerprint and `root` fingerprint, and each root's representative key (`leader`)."""
    fingerprints = stage_to_parquet(
        docs.select(
            row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    id_nulls_last = F.struct(F.col("key.doc_id").isNull(), "key")
    deduplicated = stage_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min_by("key", id_nulls_last).alias("key")
        ),
        "fingerprints",
    )
    roots = cluster_fingerprints(
        deduplicated.select("fingerprint"), max_distance, tile_size
    ).hint("merge")

    def with_root(df: DataFrame) -> DataFrame:
        return df.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    representatives = stage_to_parquet(
        with_root(deduplicated)
        .groupBy("root")
        .agg(F.min_by("key", id_nulls_last).alias("leader")),
        "leaders",
    )
    return with_root(fingerprints), representatives.hint("merge")


def _with_bucket_keys(fingerprints: DataFrame, homes_only: bool) -> DataFrame:
    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for layout, rows, keys in generate_fuzzy_keys(
                values.view(np.uint64), homes_only
            ):
                layouts = np.full(len(rows), layout, np.int8)
                yield pa.record_batch(
                    {
                        "layout": layouts,
                        "bucket": keys.view(np.int64),
                        "fingerprint": values[rows],
                    }
                )

    return fingerprints.mapInArrow(
        add_keys, "layout byte, bucket long, fingerprint long"
    )


def _find_skewed_buckets(fingerprints: DataFrame, tile_size: int) -> DataFrame:
    """Estimate from a sample how many `parts` each bucket larger than `tile_size` should be split into."""
    sampling_factor = max(tile_size // _SAMPLES_PER_TILE, 1)
    sampled = _with_bucket_keys(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), F.lit(sampling_factor)) == 0),
        homes_only=False,
    )
    part_counts = sampled.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") * sampling_factor / tile_size).alias("parts")
    )
    return with_join_hint(
        stage_to_parquet(part_counts.filter(F.col("parts") > 1), "crowded")
    )


def _assign_tiles(
    bucketed: DataFrame, skewed_buckets: DataFrame, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Salt each row within its bucket and replicate it for every salt value on the other side of the join."""
    parts = F.coalesce("parts", F.lit(1))
    salted = bucketed.join(skewed_buckets, _BUCKET_KEYS, "left").withColumn(
        salt_col, F.pmod(F.xxhash64("fingerprint"), parts)
    )
    return salted.withColumn(
        other_salt_col, F.explode(F.sequence(F.lit(0), parts - 1))
    ).drop("parts")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(texts, WHITESPACE_LOWERCASE_SPLIT_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], n_shingles)
    byte_starts = words.starts[shingle_starts]
    byte_ends = words.starts[shingle_starts + np.repeat(widths, n_shingles)] - 1
    buffer = words.spaced.tobytes()
    digests = (
        xxh64_intdigest(buffer[start:end], _SEED)
        for start, end in zip(byte_starts.data, byte_ends.data)
    )
    bit_counts = _count_set_bits(
        np.fromiter(digests, "<u8", len(shingle_starts)), n_shingles
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def _count_set_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set per group, summing up to 255 hashes at a time in byte-wide lanes."""
    n_chunks = -(-group_sizes // 255)
    group_ids = lengths_to_group_ids(n_chunks)
    starts = lengths_to_offsets(group_sizes)[group_ids] + 255 * concat_ranges(
        0, n_chunks
    )
    lanes = [
        np.add.reduceat(hashes >> bit & 0x0101010101010101, starts).view(np.uint8)
        for bit in range(8)
    ]
    counts = np.zeros((len(group_sizes), 64), np.int64)
    counts[n_chunks > 0] = np.add.reduceat(
        np.stack(lanes, axis=1).reshape(-1, 64),
        find_run_starts(group_ids),
        dtype=np.int64,
    )
    return counts
