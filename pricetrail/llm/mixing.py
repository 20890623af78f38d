"""Mixing sources to target weights with hash thresholds, in built-in functions only.

Every document draws a lot, a hash of its id and text. A source's target is met by some full passes over it, plus the
documents whose lot is under a threshold. That threshold comes from a histogram of words by the lot's leading bits, of
which only the bucket on the boundary is refined further. No document is sorted, and a hot source shrinks to one
histogram per task before any shuffle. All budgets use the same lots, so a smaller mix is contained in every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.ordered import with_window_measures, row_number
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.rows import join_on_key, with_join_hint

_LOT_BITS, _BUCKET_BITS = 60, 10
_QUOTA_KEYS = ["key", "budget"]


def word_count(text: Column | str) -> Column:
    """The number of words between ASCII white space, as a bigint; 0 for null."""
    return F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A table of `source` and `weight` that deals the weights out in turn, in order of code point with null last."""
    sources = stage_to_parquet(docs.select("source").distinct(), "sources")
    numbered = with_window_measures(
        WindowBlocks.plan(sources, [], [F.col("source").isNull(), "source"]),
        number=row_number(),
    )
    turn = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", F.lit([float(weight) for weight in cycle])[turn].alias("weight")
    )


@dataclass(frozen=True)
class SourceMixture:
    """How often to take each document, for one or more budgets.

    A source's taken words miss its target by at most half of one document. Rows of equal source, id and text draw the
    same lot, so they count as one document. A null source is a source of its own, and a null text has size 0.

    Attributes:
        sizes: One row per document: `doc_id`, its source as `key`, its `size` in words and its `lot`.
        quotas: One row per source and `budget`: `source_size`, `target`, the full `passes` and the `threshold`.
        budgets: The budgets that were planned.
    """

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 3,
    ) -> SourceMixture:
        """Share each budget among the sources and find their thresholds.

        Args:
            docs: Documents with a `source`.
            weights: Rows of `source` and `weight`. A source without a positive weight is left out of the mix.
            budgets: Sizes of the mix, as shares of all words in `docs`.
            max_passes: A target stops at this multiple of its source's size, and the excess is shared out again.
        """
        columns = (
            "doc_id",
            _source_key().alias("key"),
            word_count("text").alias("size"),
            _sampling_hash().alias("lot"),
        )
        sizes = stage_to_parquet(docs.select(*columns), "sizes")
        given = weights.select(
            _source_key().alias("key"), F.col("weight").cast("double")
        )
        totals = (
            sizes.select("key", "size")
            .unionByName(given, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.sum("size").alias("source_size"),
                F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
            )
        )
        sources = stage_to_parquet(
            totals.filter(F.col("source_size").isNotNull()), "source-sizes"
        )
        budgets = tuple(dict.fromkeys(map(float, budgets)))
        targets = reduce(
            lambda some, more: some.union(more),
            (_compute_source_targets(sources, one, max_passes) for one in budgets),
        )
        quotas = targets.join(_thresholds(sizes, targets), _QUOTA_KEYS, "left").fillna(
            {"threshold": 0}
        )
        return cls(sizes, stage_to_parquet(quotas.drop("wanted"), "quotas"), budgets)

    def ledger(self, budget: float = 1.0) -> DataFrame:
        """One row per document: `doc_id`, `size`, its source's `source_size` and `target`, and the `copies` taken."""
        shares = self.sizes.join(with_join_hint(self._quotas_for(budget)), "key")
        return shares.select(
            "doc_id", "size", "source_size", "target", _copy_count().alias("copies")
        )

    def take(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """The mix itself: each row of the planned documents as many times as it is taken."""
        packed = docs.select(
            F.struct("*").alias("row"), "source", _sampling_hash().alias("lot")
        )
        shares = join_on_key(
            packed, _source_key(), with_join_hint(self._quotas_for(budget)), "inner"
        )
        return shares.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
        ).select("row.*")

    def _quotas_for(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"budget must be one of the planned {self.budgets}, not {budget}"
            )
        return self.quotas.filter(F.col("budget") == budget)


def _source_key() -> Column:
    """The source inside a struct, where null equals null."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - _LOT_BITS
    )


def _copy_count() -> Column:
    return (F.col("passes") + (F.col("lot") < F.col("threshold")).cast("int")).cast(
        "int"
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Each source's `target`, as full `passes` and the words still `wanted` after them."""
    ceiling = F.col("source_size") * float(max_passes)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, budget, ceiling), ceiling
    )
    passes = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size"))))
    wanted = target - passes * F.col("source_size")
    return sources.withColumns(
        {"budget": F.lit(budget), "target": target, "passes": passes, "wanted": wanted}
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, ceiling: Column
) -> float:
    """Raise the words given per unit of weight until the sources below their ceiling have absorbed all excess."""
    level = 0.0
    while True:
        is_full = F.col("weight") * level >= ceiling
        unplaced = F.sum("source_size") * budget - F.sum(
            F.when(is_full, ceiling).otherwise(0.0)
        )
        raised = sources.agg(
            F.try_divide(unplaced, F.sum(F.when(~is_full, F.col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return level
        level = raised


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The lot below which a source's documents hold about its wanted words, found `_BUCKET_BITS` bits at a time."""
    candidates = sizes.filter(F.col("size") > 0).drop("doc_id")
    searches = targets.filter(F.col("wanted") > 0).select(
        *_QUOTA_KEYS, F.lit(0).cast("long").alias("bucket"), "wanted"
    )
    is_settled = F.col("least_lot") == F.col("greatest_lot")
    settled = None
    for shift in range(_LOT_BITS, 0, -_BUCKET_BITS):
        inside = candidates.withColumn("bucket", F.shiftright("lot", shift)).join(
            with_join_hint(searches), ["key", "bucket"]
        )
        boundaries = stage_to_parquet(
            _find_boundary_buckets(inside, shift - _BUCKET_BITS), "boundaries"
        )
        settled = (
            boundaries.filter(is_settled)
            if settled is None
            else settled.union(boundaries.filter(is_settled))
        )
        searches = boundaries.filter(~is_settled).select(*searches.columns)
        if searches.isEmpty():
            break
    is_nearer_with_it = (2 * F.col("wanted") >= F.col("size")).cast("long")
    return settled.select(
        *_QUOTA_KEYS, (F.col("least_lot") + is_nearer_with_it).alias("threshold")
    )


def _find_boundary_buckets(inside: DataFrame, shift: int) -> DataFrame:
    """For each search, the finer bucket in which its wanted words run out, and what is still wanted from that one."""
    histogram = inside.groupBy(
        *_QUOTA_KEYS, "wanted", F.shiftright("lot", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("lot").alias("least_lot"),
        F.max("lot").alias("greatest_lot"),
    )
    before = F.sum("size").over(
        Window.partitionBy(*_QUOTA_KEYS).orderBy("bucket")
    ) - F.col("size")
    narrowed = histogram.withColumn("wanted", F.col("wanted") - before)
    return narrowed.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))
