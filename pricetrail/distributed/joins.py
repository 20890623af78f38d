"""Skew-tolerant joins from a large fact table with hot keys to a lookup table of any size with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import materialize
from pricetrail.distributed.sizing import (
    draw_block_sample,
    fits_broadcast,
    draw_pilot_sample,
)

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_BITMAP_WORDS = 1 << 20


class LookupTable:
    """A lookup table, materialized and sized once. Uses a broadcast join if it is small, otherwise a salted join."""

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> None:
        self.table = materialize(lookup_df)
        self._keys = list(join_keys)
        self._is_small = fits_broadcast(self.table)

    def join(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `fact_df`, as the left side, to the lookup table. Null keys never match."""
        if how not in _SUPPORTED_JOIN_TYPES:
            raise ValueError(f"how must be one of {_SUPPORTED_JOIN_TYPES}, not {how!r}")
        if self._is_small:
            return fact_df.join(F.broadcast(self.table), self._keys, how)
        return _salted_join(fact_df, self.table, self._keys, how)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `fact_df` to a lookup table that is used only once. See `LookupTable`."""
    return LookupTable(lookup_df, join_keys).join(fact_df, how)


def with_group_aggregates(
    fact_df: DataFrame, group_keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like an unbounded window but without shuffling a whole group to one task."""
    fact_df = materialize(fact_df)
    aggregates_df = fact_df.groupBy(*group_keys).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return lookup_join(fact_df, aggregates_df, group_keys)


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Keep rows whose `id_col` is in `ids_df`, which matches a small fraction of them but may be too big to broadcast.

    A bounded-size bitmap of id hashes (a single-hash Bloom filter) drops most other rows before the exact join's shuffle.
    """
    distinct_ids_df = ids_df.select(id_col).distinct()
    id_hash = F.xxhash64(F.col(id_col).try_cast(df.schema[id_col].dataType))
    word_idx = F.pmod(F.shiftright(id_hash, 6), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, F.lit(64)).cast("int")
    )
    bitmap_df = F.broadcast(
        ids_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    candidates_df = df.join(
        bitmap_df,
        (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0),
        "left_semi",
    )
    return candidates_df.join(distinct_ids_df, id_col, "left_semi")


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with one salt per block of each hot key's fact rows, replicating lookup rows for hot keys only.

    The lookup table is known to be large, so a merge hint stops Spark from broadcasting it based on a size estimate.
    """
    key_hash = F.xxhash64(*join_keys)
    block_sample = draw_block_sample(
        draw_pilot_sample(fact_df.select(key_hash.alias("_hot_key"))), F.col("_hot_key")
    )
    if block_sample is None:
        return fact_df.join(lookup_df.hint("merge"), join_keys, how)
    sample_df, samples_per_block = block_sample
    salt_counts_df = sample_df.groupBy("_hot_key").agg(
        F.ceil(F.count("*") / samples_per_block).alias("_salts")
    )
    # Safe to broadcast: two numbers per key that exceeds one block, and `draw_block_sample` caps the number of blocks.
    hot_keys_df = F.broadcast(materialize(salt_counts_df.filter(F.col("_salts") > 1)))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys_df, key_hash == F.col("_hot_key"), "left").select(
            df["*"], salt.alias("_salt")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_fact_df = with_salt(fact_df, F.pmod(F.xxhash64(fact_df["*"]), num_salts))
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_fact_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
