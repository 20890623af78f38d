"""Training corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and consumes the previous output.
Results are staged as Parquet under `spark.checkpoint.dir`, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.decontamination import drop_contaminated
from pricetrail.llm.language_id import train_language_identifier
from pricetrail.llm.mixing import SourceMixture, assign_round_robin_weights
from pricetrail.llm.queries import SOURCE_WEIGHTS, store_tokens
from pricetrail.llm.simhash import drop_near_duplicates
from pricetrail.llm.tables import read_documents, read_benchmark_items


def keep_recognised_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the `lang` labels and drop documents unlikely to be in any of those languages.

    Null, empty and letterless texts are dropped. Documents without a `lang` are still classified by their text.
    """
    return train_language_identifier(docs).keep_recognised(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`. Keep all if there are no items."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Repeated documents keep their id."""
    return SourceMixture.plan(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).take(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of every row, including repeats, and return each row's location, length and checksum."""
    return store_tokens(docs, out_dir)


STAGES = [
    ("language_id", keep_recognised_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Write tokens to `out_dir`, or scratch storage by default."""
    *preprocessing_stages, (_, output_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, transform in preprocessing_stages:
        docs = stage_to_parquet(transform(spark, docs, sf_dir), name)
    return output_stage(spark, docs, sf_dir, out_dir)
