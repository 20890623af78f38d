"""Test the quality classifier: gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest

from pricetrail.llm.attention import Bags, GatedAttention
from pricetrail.llm.quality import train_quality_classifier
from pricetrail.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

LABEL_SCHEMA = "doc_id long, quality int"


def page(seed):
    """Generate an eight-passage document. Odd seeds corrupt one passage with uppercase and exclamation marks."""
    passages = [generate_text(8 * seed + i, 64) for i in range(8)]
    if seed % 2:
        passages[seed % 8] = passages[seed % 8].upper().replace(" ", "!! ")
    return "\n".join(passages)


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = with_clashing_columns(
        documents(
            spark, [*((seed, page(seed)) for seed in range(120)), *EDGE_CASE_ROWS[:6]]
        )
    )
    edge_case_labels = [
        (None, 1),
        (0, None),
        (0, 1),
        (2, 7),
        (555, 0),
        (9_001, 0),
        (9_002, 0),
        (9_002, 1),
    ]
    labels_df = spark.createDataFrame(
        [*((seed, 1 - seed % 2) for seed in range(120)), *edge_case_labels],
        LABEL_SCHEMA,
    )
    return train_quality_classifier(docs_df, labels_df)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(rng.normal(size=layer.shape) for layer in GatedAttention.untrained(4, 3, 2))
    )
    bags = Bags(rng.normal(size=(9, 4)), np.array([1, 5, 3]))
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(layer, idx, delta):
        layer[idx] += delta
        probability = network.forward(bags).probability
        layer[idx] -= delta
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for layer, gradient in zip(network, network.gradients(bags, labels)):
        for idx in np.ndindex(layer.shape):
            numerical_grad = (
                compute_perturbed_loss(layer, idx, 1e-6)
                - compute_perturbed_loss(layer, idx, -1e-6)
            ) / 2e-6
            assert gradient[idx] == pytest.approx(numerical_grad, abs=1e-6)


def test_corrupted_passage_determines_label_and_gets_highest_attention(
    spark, classifier
):
    for row in classifier.score(
        documents(spark, [(seed, page(seed)) for seed in range(200, 240)])
    ).collect():
        assert (
            sum(row.attention) == pytest.approx(1)
            and (row.score < 0.5) == row.doc_id % 2
        )
        assert row.doc_id % 2 == 0 or np.argmax(row.attention) == row.doc_id % 8


def test_edge_case_scores_depend_only_on_text(scattered, classifier):
    result = classifier.score(
        with_clashing_columns(documents(scattered, EDGE_CASE_ROWS))
    ).toArrow()

    scores_by_text = {
        (row["text"] or "").strip(): row["score"] for row in result.to_pylist()
    }
    assert len(result) == len(EDGE_CASE_ROWS) and keeps_clashing_columns(result)
    for row in result.to_pylist():
        assert 0 <= row["score"] <= 1 and row["score"] == pytest.approx(
            scores_by_text[(row["text"] or "").strip()]
        )


def test_scores_default_to_one_half_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])

    scored_df = train_quality_classifier(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA)
    ).score(docs_df)

    assert_rows_equal(scored_df.select("doc_id", "score"), [(1, 0.5), (2, 0.5)])


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_sample_rows(sample_dir, "labels")
    }

    result = [
        row
        for row in quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]

    assert all(row.predicted == (row.score >= 0.3) for row in result)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in result
                    if true_labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
