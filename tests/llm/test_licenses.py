"""Test license scanning against a brute-force comparison of every block with every template."""

from __future__ import annotations

import random

import pytest

from pricetrail.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from pricetrail.llm.licenses import block_stride, scan_licenses
from pricetrail.llm.queries import license_findings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    keeps_clashing_columns,
    plain_words,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal


def find_notices_brute_force(text, templates=TEMPLATES, threshold=0.9):
    words = plain_words(text)
    for template in templates:
        template_words = plain_words(template.text)
        stride = block_stride(len(template_words))
        required = plain_words(template.needs)
        excluded = plain_words(template.unless)
        for start in range(0, len(words), stride):
            block = set(words[start : start + 2 * stride])
            containment = len(block.intersection(template_words)) / len(
                set(template_words)
            )
            if (
                containment >= threshold
                and block.issuperset(required)
                and block.isdisjoint(excluded)
            ):
                yield template.label, start, min(
                    2 * stride, len(words) - start
                ), containment


def find_mentions_brute_force(text):
    words = plain_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_filtered_scan_matches_brute_force(scattered, threshold):
    rng = random.Random(threshold)

    def sample_text(n_words):
        return " ".join(
            rng.choices(
                "abcdefghijklmnopqrst", [1 / rank for rank in range(1, 21)], k=n_words
            )
        )

    templates = [
        LicenseTemplate(
            f"t{size}", sample_text(size), sample_text(size % 2), "t" * (size % 3 == 0)
        )
        for size in range(1, 25)
    ]
    docs_df = documents(scattered, [(i, sample_text(i)) for i in range(120)])

    for row in scan_licenses(docs_df, templates, {}, threshold).collect():
        assert sorted(map(tuple, row.notices)) == sorted(
            find_notices_brute_force(row.text, templates, threshold)
        )


def test_labels_each_notice_correctly_regardless_of_offset(spark):
    notices = [
        (template.label, template.text.upper().replace(" ", "\n# ", 2))
        for template in TEMPLATES
    ]
    rows = [
        (offset, f"{generate_text(1, offset)}\n{text}\n{generate_text(2, 70)}", label)
        for label, text in notices
        for offset in (0, 7, 63)
    ]

    for row in scan_licenses(documents(spark, rows), phrases={}).collect():
        assert (row.labels, row.score) == ([row.lang], 1.0)


def test_detects_reworded_notice_with_lower_score(spark):
    text = "Redistribution and use, in source or compiled forms, with or without modification, are permitted provided "

    [row] = scan_licenses(
        documents(spark, [(1, text + "that the following conditions are met")])
    ).collect()

    assert row.labels == ["bsd"] and 0.9 <= row.score < 1


def test_no_matches_in_edge_case_rows_or_across_document_boundaries(spark):
    rows = [*EDGE_CASE_ROWS, (1, "MIT"), (2, "License"), (3, "mité license")]

    result = scan_licenses(
        with_clashing_columns(documents(spark, rows).orderBy("doc_id").coalesce(1))
    ).toArrow()

    assert keeps_clashing_columns(result)
    expected = [(row[0], len(plain_words(row[1])), 0.0) for row in rows]
    assert_rows_equal(result.select(["doc_id", "n_words", "score"]), expected)


def test_license_findings_match_brute_force_on_sample_corpus(spark, data_root):
    def build_expected_row(doc_id, text, *_):
        mentions = find_mentions_brute_force(text)
        notices = list(find_notices_brute_force(text))
        offsets = [offset for offset, _ in mentions]
        mention_labels = {label for _, label in mentions}
        labels = (
            ",".join(sorted(label_set))
            for label_set in (
                mention_labels,
                mention_labels | {notice[0] for notice in notices},
            )
        )
        score = max([float(bool(mentions)), *(notice[3] for notice in notices)])
        offset_bounds = min(offsets, default=None), max(offsets, default=None)
        return (
            doc_id,
            len(plain_words(text)),
            len(offsets),
            *offset_bounds,
            *labels,
            score,
        )

    data_dir = str(data_root / "sf0.001")
    expected = [build_expected_row(*row) for row in read_sample_rows(data_dir)]

    assert any(row[2] for row in expected)
    assert_rows_equal(license_findings(spark, data_dir), expected)
