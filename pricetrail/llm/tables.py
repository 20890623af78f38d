"""Readers for the Parquet tables in a corpus directory. Each is `<name>.parquet`, either a file or a directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricetrail.distributed.files import escape_glob
from pricetrail.llm.decontamination import split_prompt_and_continuation


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: `doc_id`, `text`, `lang`, `source` and any other columns."""
    return _read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and `quality` (0 or 1)."""
    return _read_table(spark, data_dir, "labels")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table (`item_id`, `text`) and split each text into a question and an answer."""
    return split_prompt_and_continuation(_read_table(spark, data_dir, "benchmark"))


def default_tokenizer_path() -> str:
    """Return the byte-level BPE vocabulary path, in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")
