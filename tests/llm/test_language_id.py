"""Test language identification: held-out accuracy, sparsity, calibration and training sample limits."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm.language_id import Ftrl, fit_temperature, train_language_identifier
from pricetrail.llm.queries import document_languages
from pricetrail.llm.samples import SampleLimit
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal, to_sorted_rows

LANGUAGES = ("east", "north", "south")
TRAINING_ROWS = [
    (i, generate_text(i, 5 + i % 40, LANGUAGES[i % 3]), LANGUAGES[i % 3])
    for i in range(150)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(
        with_clashing_columns(documents(spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS]))
    )


def test_predicts_dominant_language_of_unseen_documents(spark, identifier):
    unseen_rows = [
        (i, generate_text(1_000 + i, 12, lang).upper(), lang)
        for i in range(20)
        for lang in LANGUAGES
    ]
    mixed_language_row = (
        99,
        f"{generate_text(1, 3, 'north')} {generate_text(1, 3_000, 'east')}",
        "east",
    )

    predictions = identifier.identify(
        documents(spark, [*unseen_rows, mixed_language_row])
    ).collect()

    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(scattered, identifier):
    docs_df = with_clashing_columns(
        documents(scattered, [*EDGE_CASE_ROWS, (1, "́ ½ _"), (2, "字")])
    )

    predictions = identifier.identify(
        docs_df.withColumn("score", F.lit("replaced"))
    ).toArrow()

    assert len(predictions) == len(EDGE_CASE_ROWS) + 2 and keeps_clashing_columns(
        predictions
    )
    for row in predictions.to_pylist():
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in LANGUAGES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_filter_drops_unknown_scripts_and_unwanted_languages(spark, identifier):
    docs_df = documents(
        spark,
        [
            (1, generate_text(7, 20)),
            (2, generate_text(7, 20, "east")),
            (3, "完全 未知 文字 系统"),
            (4, None),
        ],
    )

    assert_rows_equal(
        identifier.keep_recognised(docs_df, min_score=0.8).select("doc_id"),
        [(1,), (2,)],
    )
    assert_rows_equal(
        identifier.keep_recognised(docs_df, min_score=0.8, wanted=["east"]).select(
            "doc_id"
        ),
        [(2,)],
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text")])

    assert_rows_equal(
        train_language_identifier(docs_df)
        .identify(docs_df)
        .select("lang_pred", "score"),
        [("und", 0.0)],
    )


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    examples = [
        (np.array([label, 2 + rng.integers(50)]), np.array([0.9, 0.1], np.float32))
        for label in labels
    ]

    dense, sparse = (Ftrl(l1=l1).fit(examples, labels, (52, 2)) for l1 in (0.0, 0.3))

    assert dense.all() and not sparse[2:].any() and sparse[0, 0] > 0 > sparse[1, 0]


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)

    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_sampling_respects_size_limits_and_retains_rare_labels(scattered):
    rows = [(i, f"text {i:05}", "rare" if i < 10 else "common") for i in range(3_000)]
    labelled_df = documents(scattered, rows).select(
        "text", F.col("lang").alias("label")
    )
    row_limit = SampleLimit(max_rows=100)
    byte_limit = SampleLimit(max_rows=100, max_bytes=205)

    sample = row_limit.collect(row_limit.thin(labelled_df))

    assert len(sample) <= 100 and Counter(sample["label"].to_pylist())["rare"] == 10
    assert (
        byte_limit.collect(byte_limit.thin(labelled_df.repartition(7))) == sample[:20]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = {doc_id: lang for doc_id, _, lang, *_ in read_sample_rows(sample_dir)}

    result = to_sorted_rows(document_languages(spark, sample_dir))

    assert [row[:2] for row in result] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang
                for doc_id, held_out, lang, _ in result
                if held_out
            ]
        )
        > 0.98
    )
