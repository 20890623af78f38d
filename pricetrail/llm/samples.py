"""Size-limited, deterministic sampling of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.rows import with_join_hint

_SAMPLING_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a training sample. Texts are never truncated; those over `max_bytes // 8` are skipped."""

    max_rows: int = 6_000
    max_bytes: int = 32 << 20

    def thin(self, df: DataFrame) -> DataFrame:
        """Downsample to at most `max_rows` distinct rows, with an equal quota for each non-null `label`.

        Adds `weight`, the inverse sampling probability, and `lot`, a hash used as a pseudorandom sort key.
        """
        labelled = df.filter(F.col("label").isNotNull())
        counts = stage_to_parquet(labelled.groupBy("label").count(), "label-counts")
        weight = F.greatest(F.col("count") * counts.count() / self.max_rows, F.lit(1.0))
        row_hash = F.xxhash64(*df.columns)
        weighted = (
            labelled.join(with_join_hint(counts), "label")
            .withColumn("weight", weight)
            .drop("count")
        )
        sampled = weighted.filter(
            F.pmod(row_hash, F.lit(_SAMPLING_HASH_RANGE)) * F.col("weight")
            < _SAMPLING_HASH_RANGE
        )
        return (
            sampled.distinct()
            .withColumn("lot", F.xxhash64(row_hash))
            .orderBy("lot")
            .limit(self.max_rows)
        )

    def collect(self, sampled: DataFrame) -> pa.RecordBatch | None:
        """Collect sampled rows with their `text` in `lot` order, up to the limits. Return None if there are none."""
        text_bytes = F.zeroifnull(F.octet_length("text"))
        candidates = (
            sampled.filter(text_bytes <= self.max_bytes // 8)
            .orderBy("lot", "text")
            .limit(self.max_rows)
        )
        cumulative_window = Window.orderBy("lot", "text").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        within_limit = candidates.withColumn(
            "fits", F.sum(text_bytes).over(cumulative_window) <= self.max_bytes
        ).filter("fits")
        sample = within_limit.select("text", "label", "weight").toArrow()
        return sample.combine_chunks().to_batches()[0] if len(sample) else None
