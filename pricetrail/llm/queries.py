"""Predefined reports on a corpus directory. Each applies one operator and returns one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import new_scratch_path
from pricetrail.llm.decontamination import find_leaks
from pricetrail.llm.language_id import train_language_identifier
from pricetrail.llm.licenses import distinct_labels, scan_licenses
from pricetrail.llm.lm_scoring import train_language_model
from pricetrail.llm.mixing import SourceMixture, assign_round_robin_weights
from pricetrail.llm.quality import train_quality_classifier
from pricetrail.llm.simhash import find_near_duplicate_groups
from pricetrail.llm.substrings import remove_repeated_spans
from pricetrail.llm.tables import (
    default_tokenizer_path,
    read_documents,
    read_labels,
    read_benchmark_items,
)
from pricetrail.llm.token_store import read_token_store, write_token_store

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_CUTOFF = 0.3


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture with round-robin source weights."""
    docs = read_documents(spark, data_dir)
    allocations = SourceMixture.plan(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).ledger()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams found in earlier documents, and return word counts and a SHA-256 of the remaining text."""
    deduplicated = remove_repeated_spans(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=5)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a neural and a unigram model, trained with a 10% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=10)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of exact license name matches (the baseline) and all licenses detected per document."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(distinct_labels(F.col("mentions")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=5)
    scored = train_quality_classifier(
        docs, read_labels(spark, data_dir).filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and maximum match metrics."""
    metric_names = ("bm25", "question_overlap", "answer_overlap", "longest_run")
    return find_leaks(
        read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            F.zeroifnull(F.array_max(F.col("leaks")[name])).alias(name)
            for name in metric_names
        ),
    )


def token_output(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents and return a per-document summary of the stored data."""
    return store_tokens(read_documents(spark, data_dir), out_dir)


def store_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write a token store, in scratch storage by default, and read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    store = write_token_store(
        docs,
        out_dir or new_scratch_path(spark, "tokens"),
        tokenizer_file or default_tokenizer_path(),
    )
    return read_token_store(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(one_in: int) -> Column:
    """Flag a deterministic fraction of ids. A null id yields null, so the document is scored but never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 0
