"""Benchmark decontamination: detect documents that contain leaked test items.

Every passage of every document is a BM25 query against an index of the items. An item's threshold is the minimum score
over all runs of its words, so no copied run is missed. Each hit is then verified by the n-gram overlap between the text
around the passage and the item's question and answer. The index is shipped to the executors, so the search needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.arrays import (
    between,
    distinct,
    hash_ngrams,
    lengths_to_group_ids,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from pricetrail.llm.batches import build_list_array, records, text_udf
from pricetrail.llm.bm25 import BlockMaxIndex, build_bm25_postings
from pricetrail.llm.rows import join_on_key, with_join_hint, row_key, temp_column_name
from pricetrail.llm.words import PUNCTUATION_LOWERCASE_SPLIT_TABLE, Words

_LEAKS_SCHEMA = "array<struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double, longest_run: long>>"
_PASSAGE_STRIDE = 48
# A word is a stop word if its document frequency exceeds both this fraction of the items and this count.
_STOP_SHARE, _STOP_ITEMS = 0.05, 8
# Strip invisible format characters, treat non-ASCII symbols as word separators, and tokenize scripts written without
# spaces by character.
_NORMALISATION_RULES = (
    (r"\p{Cf}", ""),
    (r"[^\x00-\x7F\pL\pN\pM]|([\p{Han}\p{Hiragana}\p{Katakana}]\pM*)", r" \1 "),
)


@dataclass(frozen=True)
class LeakRule:
    """Criteria for flagging a document as containing an item. Matching ignores case, punctuation and Unicode form.

    Attributes:
        run_words: Flag a document with this many consecutive words of the item, or all words of a shorter item.
        min_overlap: Also flag it if a passage retrieves the item and the surrounding text covers at least this fraction
            of both the question and the answer.
        gram_words: The n-gram size. An item's word counts as covered if it is part of a shared n-gram.
        min_item_words: Shorter items are ignored, since they occur in clean text by chance.
    """

    run_words: int = 13
    min_overlap: float = 0.5
    gram_words: int = 4
    min_item_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= min(self.run_words, self.min_item_words):
            raise ValueError(
                "gram_words must be positive, and at most run_words and min_item_words"
            )


def split_prompt_and_continuation(items: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` (the first half of its words) and an `answer` (the rest)."""
    words = F.split(F.trim("text"), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")
    question, answer = (
        F.array_join(F.slice(words, start, half), " ") for start in (F.lit(1), half + 1)
    )
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Add a `leaks` column with each matched item's ID and maximum BM25 score, overlaps and shared run length.

    `items` has an integer `item_id`, a `question` and an `answer`. A null or empty question or answer counts as fully
    covered, and items are deduplicated. A null or empty text has no leaks, and invalid UTF-8 bytes act as word
    separators. A benchmark with more than `index_bytes` of text is indexed in shards of about that size, and the
    documents are scanned once per shard.
    """
    return _with_leaks(docs, "leaks", items, rule, index_bytes)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the documents in which `find_leaks` detects a leak."""
    leaks_col = temp_column_name()
    return (
        _with_leaks(docs, leaks_col, items, rule, index_bytes)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame, output_col: str, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    """Add the leaks from all shards as `output_col`.

    Each shard after the first runs in a separate scan and stages its results, so a task holds one index at a time.
    """
    shards = _build_benchmark_shards(items, rule, index_bytes)
    staged_leaks = None
    first_shard = next(shards, None)
    leaks = (
        first_shard.leaks_in("text") if first_shard else F.array().cast(_LEAKS_SCHEMA)
    )
    for shard in shards:
        shard_leaks = stage_to_parquet(
            docs.select(
                row_key().alias("key"), F.explode(shard.leaks_in("text")).alias("leak")
            ),
            "leaks",
        )
        staged_leaks = (
            shard_leaks if staged_leaks is None else staged_leaks.union(shard_leaks)
        )
    if staged_leaks is None:
        return docs.withColumn(output_col, F.sort_array(leaks))
    leaks_by_doc = with_join_hint(
        stage_to_parquet(
            staged_leaks.groupBy("key").agg(F.collect_set("leak").alias(output_col)),
            "leaks",
        )
    )
    combined = F.concat(leaks, F.coalesce(output_col, F.array()))
    return join_on_key(docs, row_key(), leaks_by_doc).withColumn(
        output_col, F.sort_array(combined)
    )


def _build_benchmark_shards(
    items: DataFrame, rule: LeakRule, index_bytes: int
) -> Iterator[_BenchmarkShard]:
    text_cols = (
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in ("question", "answer")
    )
    items = stage_to_parquet(
        items.select(F.col("item_id").cast("long"), *text_cols).fillna("").distinct(),
        "items",
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")) + 16)).first()[0]
        or 0
    )
    n_shards = -(-n_bytes // index_bytes)
    for shard_id in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_id
        ).toArrow()
        if len(
            shard_items := shard_items.filter(
                _tokenize_items(shard_items).counts >= rule.min_item_words
            )
        ):
            yield _BenchmarkShard(shard_items, rule)


def _split(texts: pa.Array) -> Words:
    normalised = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    for pattern, replacement in _NORMALISATION_RULES:
        normalised = pc.replace_substring_regex(normalised, pattern, replacement)
    return Words.split(normalised, PUNCTUATION_LOWERCASE_SPLIT_TABLE)


def _tokenize_items(items: pa.Table) -> Words:
    space = pa.scalar(" ", items["question"].type)
    return _split(
        pc.binary_join_element_wise(
            items["question"], items["answer"], space
        ).combine_chunks()
    )


class _BenchmarkShard:
    """A shard of benchmark items, with a BM25 index for retrieval and an n-gram index for verifying hits."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        words = _tokenize_items(items)
        encoded = words.strings().dictionary_encode()
        terms = encoded.indices.to_numpy().astype(np.int64)
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._lengths = words.counts
        self._question_lengths = _split(items["question"].combine_chunks()).counts
        self._index = self._build_index(words, terms)
        starts = np.flatnonzero(words.remaining >= rule.gram_words)
        keys = _ngram_keys(
            hash_ngrams(terms, rule.gram_words)[starts], words.text_numbers[starts]
        )
        order = np.argsort(keys)
        self._grams = keys[order]
        self._gram_places = words.places[starts][order]

    def leaks_in(self, text: Column | str) -> Column:
        return text_udf(self._leaks, _LEAKS_SCHEMA)(F.make_valid_utf8(text))

    def _build_index(self, words: Words, terms: np.ndarray) -> BlockMaxIndex:
        """Build the BM25 index, dropping stop words unless an item would lose most of its minimum run score."""
        term_ids, item_idx, bm25, posting_idx = build_bm25_postings(terms, words.counts)
        is_content_word = np.bincount(term_ids)[term_ids] <= max(
            _STOP_SHARE * len(words.counts), _STOP_ITEMS
        )
        min_full_score, min_content_score = (
            _min_run_scores(words, posting_idx, scores, self._rule.run_words)
            for scores in (bm25, bm25 * is_content_word)
        )
        needs_stop_words = min_content_score < min_full_score / 4
        is_indexed = is_content_word | needs_stop_words[item_idx]
        thresholds = np.where(needs_stop_words, min_full_score, min_content_score)
        return BlockMaxIndex(
            term_ids[is_indexed],
            item_idx[is_indexed],
            bm25[is_indexed],
            thresholds,
            len(self._vocabulary),
        )

    def _leaks(self, texts: pa.Array) -> pa.Array:
        words, rule = _split(texts), self._rule
        terms = words.numbers_in(self._vocabulary)
        in_vocab_pos = np.flatnonzero(terms >= 0)
        # Passages overlap by run_words - 1, so every run is fully contained in one passage.
        n_passages = -(-words.counts // _PASSAGE_STRIDE)
        passage_to_doc = lengths_to_group_ids(n_passages)
        starts = words.bounds[passage_to_doc] + _PASSAGE_STRIDE * concat_ranges(
            0, n_passages
        )
        stops = np.minimum(
            starts + _PASSAGE_STRIDE + rule.run_words - 1,
            words.bounds[passage_to_doc + 1],
        )
        passage_idx, word_idx = between(in_vocab_pos, starts, stops)
        query_keys = distinct(passage_idx << 32 | terms[in_vocab_pos[word_idx]])
        passage_idx, item_idx, scores = self._index.search(
            query_keys >> 32, query_keys & 0xFFFFFFFF
        )

        doc_idx = passage_to_doc[passage_idx]
        item_lengths = self._lengths[item_idx]
        context_starts = np.maximum(
            starts[passage_idx] - item_lengths, words.bounds[doc_idx]
        )
        context_stops = np.minimum(
            stops[passage_idx] + item_lengths, words.bounds[doc_idx + 1]
        )
        hit_idx, text_pos, item_pos = self._shared_grams(
            terms, in_vocab_pos, item_idx, context_starts, context_stops
        )
        question_overlap, answer_overlap = self._overlaps(hit_idx, item_pos, item_idx)
        longest_runs = _longest_run_lengths(
            hit_idx, text_pos, item_pos, len(item_idx), rule.gram_words
        )
        is_leak = (longest_runs >= np.minimum(item_lengths, rule.run_words)) | (
            np.minimum(question_overlap, answer_overlap) >= rule.min_overlap
        )

        leak_idx = np.flatnonzero(is_leak)[
            np.lexsort((item_idx[is_leak], doc_idx[is_leak]))
        ]
        group_starts = find_run_starts(doc_idx[leak_idx], item_idx[leak_idx])
        metrics = {
            "bm25": scores,
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "longest_run": longest_runs,
        }
        max_metrics = {
            name: np.maximum.reduceat(values[leak_idx], group_starts)
            for name, values in metrics.items()
        }
        leaks = records(
            item_id=self._ids.take(item_idx[leak_idx[group_starts]]), **max_metrics
        )
        return build_list_array(leaks, doc_idx[leak_idx[group_starts]], len(texts))

    def _shared_grams(
        self,
        terms: np.ndarray,
        in_vocab_pos: np.ndarray,
        item_idx: np.ndarray,
        context_starts: np.ndarray,
        context_stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hit index, text position and item position of each n-gram a hit's context shares with its item."""
        ngram_size = self._rule.gram_words
        starts = in_vocab_pos[
            np.roll(in_vocab_pos, 1 - ngram_size) - in_vocab_pos == ngram_size - 1
        ]
        hit_idx, ngram_idx = between(
            starts,
            context_starts,
            np.maximum(context_stops - ngram_size + 1, context_starts),
        )
        keys = _ngram_keys(
            hash_ngrams(terms, ngram_size)[starts[ngram_idx]], item_idx[hit_idx]
        )
        matches, entry_idx = between(self._grams, keys, keys + 1)
        return (
            hit_idx[matches],
            starts[ngram_idx[matches]],
            self._gram_places[entry_idx],
        )

    def _overlaps(
        self, hit_idx: np.ndarray, item_pos: np.ndarray, item_idx: np.ndarray
    ) -> np.ndarray:
        """Return the fractions of the question and of the answer covered by shared n-grams, for each hit."""
        width = self._lengths.max()
        flat_idx = distinct(hit_idx * width + item_pos)[:, None] + np.arange(
            self._rule.gram_words
        )
        hit_idx, word_pos = np.divmod(distinct(flat_idx.ravel()), width)
        question_lengths = self._question_lengths[item_idx]
        covered = (
            np.bincount(
                2 * hit_idx + (word_pos >= question_lengths[hit_idx]),
                minlength=2 * len(item_idx),
            )
            .reshape(-1, 2)
            .T
        )
        lengths = np.stack(
            [question_lengths, self._lengths[item_idx] - question_lengths]
        )
        return np.divide(
            covered, lengths, out=np.ones(lengths.shape), where=lengths > 0
        )


def _ngram_keys(ngram_hashes: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
    return splitmix64(ngram_hashes + item_idx.astype(np.uint64)) >> 1


def _min_run_scores(
    items: Words, posting_idx: np.ndarray, scores: np.ndarray, run_words: int
) -> np.ndarray:
    """Return each item's minimum score when queried with a run of its own words. Repeated words score once per run."""
    order = np.argsort(posting_idx, kind="stable")
    repeat_distance = np.empty(len(items), np.int64)
    repeat_distance[order] = np.diff(order, prepend=0)
    repeat_distance[order[find_run_starts(posting_idx[order])]] = run_words
    remaining = items.remaining
    totals = np.zeros(len(items))
    for offset in range(run_words):
        totals += np.roll(scores[posting_idx] * (repeat_distance > offset), -offset) * (
            remaining > offset
        )
    is_full_run = (remaining >= run_words) | (items.places == 0)
    return np.minimum.reduceat(np.where(is_full_run, totals, np.inf), items.bounds[:-1])


def _longest_run_lengths(
    hit_idx: np.ndarray,
    text_pos: np.ndarray,
    item_pos: np.ndarray,
    n_hits: int,
    ngram_size: int,
) -> np.ndarray:
    """Return each hit's longest shared run in words, given the starts of its shared n-grams (duplicates allowed)."""
    order = np.lexsort((item_pos, text_pos - item_pos, hit_idx))
    order = order[find_run_starts(hit_idx[order], text_pos[order], item_pos[order])]
    row_numbers = np.arange(len(order))
    run_starts = find_run_starts(
        hit_idx[order], text_pos[order] - row_numbers, item_pos[order] - row_numbers
    )
    longest_runs = np.zeros(n_hits, np.int64)
    np.maximum.at(
        longest_runs,
        hit_idx[order[run_starts]],
        np.diff(run_starts, append=len(order)) + ngram_size - 1,
    )
    return longest_runs
