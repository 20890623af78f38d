"""Detect licence notices in documents, including slightly reworded, reordered or rewrapped ones.

Spark computes the corpus frequency of each template word, which defines the global token order for the set-similarity
join. The template set is bounded in size, so each task joins its blocks against it locally and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import between, distinct
from pricetrail.llm.batches import build_list_array, iter_chunks, records, text_udf
from pricetrail.llm.containment import PrefixIndex, TokenSets
from pricetrail.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from pricetrail.llm.rows import with_struct_fields
from pricetrail.llm.words import PUNCTUATION_LOWERCASE_SPLIT_TABLE, Words

_FINDINGS_SCHEMA = (
    "array<struct<label: string, start: long, length: long, containment: double>>"
)
_FindingArrays = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan the full text of each document for licence names and notices.

    Text is tokenised on non-alphanumeric ASCII characters, with A-Z lowercased. Word positions are zero-based. A block
    matches a template if it contains at least a `threshold` fraction of the template's distinct words. Blocks overlap
    by half and are sized per template (see `block_stride`), so every notice is fully contained in a block.

    Adds `n_words`; `mentions` (phrase matches) and `notices` (template matches), as arrays of (label, start, length,
    containment) sorted by start; the sorted distinct `labels` of both; and `score`, the maximum containment, which is 1
    for a phrase match. A null or empty text has no findings and scores 0.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    patterns = [
        *phrases,
        *(
            f"{template.text} {template.needs} {template.unless}"
            for template in templates
        ),
    ]
    scanner = _LicenseScanner(
        _sort_by_corpus_frequency(docs, _split(patterns).strings().unique()),
        templates,
        phrases,
        threshold,
    )
    scan_udf = text_udf(
        scanner.scan,
        f"n_words long, mentions {_FINDINGS_SCHEMA}, notices {_FINDINGS_SCHEMA}",
    )
    findings = F.concat("mentions", "notices")
    score = F.coalesce(F.array_max(findings["containment"]), F.lit(0.0))
    return with_struct_fields(docs, scan_udf("text")).withColumns(
        {"labels": distinct_labels(findings), "score": score}
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted distinct labels of an array of findings."""
    return F.sort_array(F.array_distinct(findings["label"]))


def block_stride(n_words: int) -> int:
    """Return a template's block stride: its word count plus a 25% margin, rounded up to a power of two."""
    return 1 << (n_words + n_words // 4 - 1).bit_length()


def _split(texts: Sequence[str]) -> Words:
    return Words.split(pa.array(texts, pa.string()), PUNCTUATION_LOWERCASE_SPLIT_TABLE)


def _sort_by_corpus_frequency(docs: DataFrame, vocabulary: pa.Array) -> pa.Array:
    """Sort the vocabulary by ascending corpus frequency."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for chunk in iter_chunks(batches):
            tokens = Words.split(
                chunk["text"], PUNCTUATION_LOWERCASE_SPLIT_TABLE
            ).numbers_in(vocabulary)
            totals += np.bincount(tokens + 1, minlength=len(totals))
        yield pa.record_batch(
            {"token": np.arange(len(vocabulary)), "count": totals[1:]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    token_counts = (
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return vocabulary.take(np.argsort(frequencies, kind="stable"))


class _LicenseScanner:
    """Executor-side scanner. Findings are parallel arrays of label ID, start position, length and containment."""

    def __init__(
        self,
        vocabulary: pa.Array,
        templates: Sequence[LicenseTemplate],
        phrases: Mapping[str, str],
        threshold: float,
    ) -> None:
        template_words = _split([template.text for template in templates])
        if not (template_words.counts.all() and _split(list(phrases)).counts.all()):
            raise ValueError("every template and phrase needs a word")
        self._vocabulary = vocabulary
        self._labels = pa.array(
            [*(template.label for template in templates), *phrases.values()],
            pa.string(),
        )
        self._phrases = {
            label_id: _split([phrase]).numbers_in(vocabulary)
            for label_id, phrase in enumerate(phrases, len(templates))
        }
        self._needed = self._sets(_split([template.needs for template in templates]))
        self._barred = self._sets(_split([template.unless for template in templates]))
        strides = np.array([block_stride(int(n)) for n in template_words.counts])
        token_sets = self._sets(template_words)
        self._indexes = {
            stride: PrefixIndex(
                token_sets, threshold, np.flatnonzero(strides == stride)
            )
            for stride in distinct(strides)
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, PUNCTUATION_LOWERCASE_SPLIT_TABLE)
        tokens = words.numbers_in(self._vocabulary)
        return records(
            n_words=words.counts,
            mentions=self._by_text(words, self._mentions(words, tokens)),
            notices=self._by_text(words, self._notices(words, tokens)),
        )

    def _sets(self, words: Words) -> TokenSets:
        return TokenSets.gather(
            words.text_numbers, words.numbers_in(self._vocabulary), len(words.counts)
        )

    def _mentions(self, words: Words, tokens: np.ndarray) -> Iterator[_FindingArrays]:
        remaining = words.remaining
        for label_id, phrase in self._phrases.items():
            starts = np.flatnonzero((tokens == phrase[0]) & (remaining >= len(phrase)))
            starts = starts[
                (tokens[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
            ]
            yield np.full(len(starts), label_id), starts, np.full(
                len(starts), len(phrase)
            ), np.ones(len(starts))

    def _notices(self, words: Words, tokens: np.ndarray) -> Iterator[_FindingArrays]:
        known_positions = np.flatnonzero(tokens >= 0)
        text_ids = words.text_numbers
        known_tokens = tokens[known_positions]
        for stride, index in self._indexes.items():
            # Build candidates only for the two blocks that cover each prefix token.
            prefix_positions = known_positions[
                np.isin(np.arange(len(self._vocabulary)), index.tokens)[known_tokens]
            ]
            text_starts = words.bounds[text_ids[prefix_positions]]
            aligned_starts = (
                prefix_positions - (prefix_positions - text_starts) % stride
            )
            starts = distinct(
                np.concatenate(
                    [aligned_starts, np.maximum(aligned_starts - stride, text_starts)]
                )
            )
            stops = np.minimum(starts + 2 * stride, words.bounds[text_ids[starts] + 1])
            token_block_ids, token_indices = between(known_positions, starts, stops)
            blocks = TokenSets.gather(
                token_block_ids, known_tokens[token_indices], len(starts)
            )
            block_ids, template_ids, containment = index.join(blocks)
            has_required = (
                self._needed.overlaps(template_ids, blocks, block_ids)
                == self._needed.sizes[template_ids]
            )
            is_match = has_required & (
                self._barred.overlaps(template_ids, blocks, block_ids) == 0
            )
            yield template_ids[is_match], starts[block_ids[is_match]], (stops - starts)[
                block_ids[is_match]
            ], containment[is_match]

    def _by_text(self, words: Words, matches: Iterable[_FindingArrays]) -> pa.Array:
        empty = (*np.zeros((3, 0), np.int64), np.zeros(0))
        label_ids, starts, lengths, containments = map(
            np.concatenate, zip(empty, *matches)
        )
        order = np.lexsort((label_ids, starts))
        text_ids = np.searchsorted(words.bounds, starts[order], side="right") - 1
        findings = records(
            label=self._labels.take(label_ids[order]),
            start=starts[order] - words.bounds[text_ids],
            length=lengths[order],
            containment=containments[order],
        )
        return build_list_array(findings, text_ids, len(words.counts))
