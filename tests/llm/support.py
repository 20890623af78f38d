"""Test document helpers. All text is synthetic, generated from artificial languages with distinct syllable sets."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

_SYLLABLES = {
    "north": "ska bro vik tun dal fjo hem sto gar lun".split(),
    "south": "mé lo çi pa rue ña zo qué bi eau".split(),
    "east": "да ни ко ру ве ло ся ту ми ша".split(),
}
_COMMON_WORDS = "the of and to in is".split()

# Column names that the operators use for intermediate results.
_CLASHING_COLUMNS = "key row root count label lot size weight bucket anchor start words marks shard copy tail serial".split()


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate deterministic text in which about a third of the words are stop words."""
    rng = random.Random(f"{seed} {lang}")

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(n_words))


# Nulls in every column, empty and very long texts, duplicate IDs and rows, int64 boundary IDs and special characters.
EDGE_CASE_ROWS = [
    (9_001, None, "north", "web"),
    (9_002, "", None, "web"),
    (9_003, " \t\r\n\v\f", "south", None),
    (9_004, "12 34 -- 56", "north", ""),
    (9_005, "One", "north", "web"),
    (9_006, "ÉCOLE Ω 😀\0 <|endoftext|> é \x1c\x85 x", None, None),
    (9_007, generate_text(901, 40_000), "north", "books"),
    (9_008, "x" * 1_200_000, None, "books"),
    (9_009, "again " * 300, None, "web"),
    (9_010, "again " * 200, None, "web"),
    *[(9_011, generate_text(902, 60), "north", "web")] * 3,
    (9_011, generate_text(903, 60), "north", "web"),
    (9_012, generate_text(902, 60), "north", "Web"),
    (None, generate_text(903, 60), "north", "web"),
    *[(None, generate_text(904, 60, "south"), "south", "web")] * 2,
    (None, None, None, None),
    (-(2**63), generate_text(905, 30), "north", "😀"),
    (2**63 - 1, generate_text(905, 30), "north", "￮"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Omitted trailing columns default to null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, which operators must accept and leave unchanged."""
    return docs_df.withColumns(
        {name: F.lit("mine") for name in [*_CLASHING_COLUMNS, "dotted.name"]}
    )


def keeps_clashing_columns(result: pa.Table) -> bool:
    """Return whether the columns added by `with_clashing_columns` are unchanged in the result."""
    return all(
        set(result[name].to_pylist()) == {"mine"}
        for name in [*_CLASHING_COLUMNS, "dotted.name"]
    )


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a sample Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split text on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
