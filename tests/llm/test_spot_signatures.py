"""Test SpotSigs against reference signatures and a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex

from pricetrail.llm.spot_signatures import COMMON_WORDS, SpotSigs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

TEXT_VARIANTS = [
    f"{generate_text(1, 30 + 9 * i)} {generate_text(i + 2, i % 4 * 6)}"
    for i in range(25)
]


def signatures(text, chain_length=2, spot_distance=1):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    content_words, anchors = [], []
    for word in words:
        if word in COMMON_WORDS:
            anchors.append((word, len(content_words)))
        else:
            content_words.append(word)
    return frozenset(
        (
            anchor,
            *content_words[
                offset
                + spot_distance
                - 1 : offset
                + chain_length * spot_distance : spot_distance
            ],
        )
        for anchor, offset in anchors or zip(words, range(1, len(words) + 1))
    )


def apply_random_word_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = "edited"
    return " ".join(words)


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize(("chain_length", "spot_distance"), [(2, 1), (3, 2)])
def test_compare_returns_jaccard_similarity_or_zero_below_floor(
    spark, chain_length, spot_distance
):
    texts = [
        *TEXT_VARIANTS,
        "The end, the END; of",
        "the end of the",
        "no anchors here",
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    pairs = [
        (i, text, texts[i - lag]) for lag in (0, 1, 9) for i, text in enumerate(texts)
    ]
    spot_sigs = SpotSigs(chain_length=chain_length, spot_distance=spot_distance)

    result_df = spot_sigs.compare(
        with_clashing_columns(documents(spark, pairs)), {"other": "lang"}, floor=0.4
    )

    signature_sets = {
        text: signatures(text, chain_length, spot_distance) for text in texts
    }
    similarities = [
        (
            doc_id,
            len(signature_sets[text]),
            jaccard(signature_sets[text], signature_sets[other]),
        )
        for doc_id, text, other in pairs
    ]
    expected = [
        (doc_id, size, similarity if similarity >= 0.4 else 0.0)
        for doc_id, size, similarity in similarities
    ]
    assert_rows_equal(
        result_df.selectExpr("doc_id", "size(signatures)", "near_other"), expected
    )


def test_navigation_boilerplate_does_not_change_signatures(spark):
    article = f"The {generate_text(1, 80)} last words"
    pages_df = documents(
        spark, [(1, article, f"Home | News | Contact\n{article}\nImprint | Jobs")]
    )

    assert SpotSigs().compare(pages_df, {"page": "lang"}).first().near_page == 1.0


@pytest.mark.parametrize(("session", "threshold"), [("spark", 0.8), ("scattered", 0.5)])
def test_match_finds_all_edges_between_distinct_signature_sets(
    request, session, threshold
):
    texts = [*TEXT_VARIANTS, *TEXT_VARIANTS[:3], *(row[1] for row in EDGE_CASE_ROWS)]
    docs_df = with_clashing_columns(
        documents(
            request.getfixturevalue(session),
            [*enumerate(texts), (None, TEXT_VARIANTS[0])],
        )
    )

    members, edges = (df.collect() for df in SpotSigs().match(docs_df, threshold))

    classes = {(row.class_id, signatures(texts[row.doc_id or 0])) for row in members}
    assert len(members) == len(texts) + 1 and len(classes) == len(dict(classes)) == len(
        set(map(signatures, texts))
    )
    pairs = [
        (left[0], right[0], jaccard(left[1], right[1]))
        for left, right in combinations(sorted(classes), 2)
    ]
    assert edges and sorted(map(tuple, edges)) == [
        pair for pair in pairs if pair[2] >= threshold
    ]


@pytest.mark.parametrize(
    ("session", "threshold", "tile_size"), [("spark", 0.8, 512), ("scattered", 0.7, 4)]
)
def test_group_returns_connected_components(request, session, threshold, tile_size):
    borderline_texts = [
        apply_random_word_edits(generate_text(50, 120), seed, 2 + seed % 9)
        for seed in range(120)
    ]
    rows = [
        *enumerate([*TEXT_VARIANTS, *borderline_texts]),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    docs_df = with_clashing_columns(documents(request.getfixturevalue(session), rows))

    groups_df = SpotSigs().group(docs_df, threshold, tile_size)

    signature_sets, labels = [signatures(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if jaccard(signature_sets[i], signature_sets[j]) >= threshold:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_labels = sorted(
        ((row[0], label) for row, label in zip(rows, labels) if row[0] is not None),
        reverse=True,
    )
    min_id_by_label = {label: doc_id for doc_id, label in doc_labels}
    assert_rows_equal(
        groups_df,
        [(row[0], min_id_by_label.get(label)) for row, label in zip(rows, labels)],
    )


def test_groups_large_near_duplicate_cluster_without_comparing_all_pairs(spark, events):
    n_copies, article = 4_000, generate_text(60, 60)
    near_duplicates_df = documents(
        spark, [(i, f"{article} seen today by reader {i}") for i in range(n_copies)]
    )

    with events.labelled("flood-of-spots"):
        component_sizes = (
            SpotSigs()
            .group(near_duplicates_df)
            .groupBy("component_id")
            .count()
            .collect()
        )

    assert component_sizes == [(0, n_copies)]
    assert events.rows_read("flood-of-spots") < n_copies**2 / 10


def test_empty_input_returns_no_members_edges_or_groups(spark):
    empty_df = documents(spark, [])

    assert [
        df.count() for df in (*SpotSigs().match(empty_df), SpotSigs().group(empty_df))
    ] == [0, 0, 0]
