"""Exact substring deduplication: remove word sequences found in an earlier document, using one FM-index per shard.

Searching every shard for every document would be quadratic, so the data is sharded by content. A window's anchor is its
minimizer, the minimum hash of its shorter n-grams. Identical windows have identical anchors, so a passage (a run of
windows sharing an anchor) is searched only in that anchor's shard, and is skipped if no other document has the anchor.
Hashes are used only for routing: the index detects duplicates by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.arrays import (
    lengths_to_offsets,
    hash_ngrams,
    lengths_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from pricetrail.llm.batches import build_list_array, iter_chunks, records, text_udf
from pricetrail.llm.fm_index import FmIndex
from pricetrail.llm.rows import join_on_key, with_join_hint, row_key, with_struct_fields
from pricetrail.llm.words import Words, strings_from_buffers

_SPAN_SCHEMA = "doc_id long, text_hash long, start int, length int"
_REMOVAL_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, length: int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, shard_passages: int = 20_000
) -> DataFrame:
    """Remove each word covered by `window` consecutive words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and all windows are matched against the original input.
    `text` becomes the remaining words joined by single spaces, or an empty string if it was null. Adds `n_words`,
    `n_removed` and `removed`, the maximal spans of removed words as (start, length). Duplicates within one id are
    kept, and documents with a null id are excluded from both sides of the matching.

    `shard_passages` is roughly how many passages a task indexes or searches at a time. It does not affect the result.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    anchor_spans = stage_to_parquet(_find_shared_anchors(docs, window), "anchors")
    passages = stage_to_parquet(
        _extract_passages(
            docs, _split_skewed_anchors(anchor_spans, window, shard_passages)
        ),
        "passages",
    )
    spans = _collect_spans_by_document(
        _search_shards(passages, window, shard_passages), "removed", "start", "length"
    )
    return with_struct_fields(
        join_on_key(docs, row_key(), spans),
        text_udf(_cut, _REMOVAL_RESULT_SCHEMA)("text", "removed"),
    )


def _find_shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Find passages whose anchor occurs in other documents, flagging whether those are `later`, `earlier` or both."""
    docs_with_ids = (
        docs.filter(F.col("doc_id").isNotNull())
        .select(row_key().alias("key"), "text")
        .select("key.*", "text")
    )
    anchor_spans = docs_with_ids.mapInArrow(
        partial(_mark_anchors, window=window), f"anchor long, salt int, {_SPAN_SCHEMA}"
    )
    anchor_window = Window.partitionBy("anchor", "salt")
    is_interior = F.col("salt") != 0
    flags = {
        "later": is_interior | (F.max("doc_id").over(anchor_window) > F.col("doc_id")),
        "earlier": is_interior
        | (F.min("doc_id").over(anchor_window) < F.col("doc_id")),
    }
    return (
        anchor_spans.withColumns(flags)
        .filter(F.col("later") | F.col("earlier"))
        .drop("salt")
    )


def _mark_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(window // 2, 1)
    ngrams_per_window = window - anchor_words + 1
    for chunk in iter_chunks(batches):
        words = Words.split(chunk["text"])
        ngram_hashes = np.pad(
            hash_ngrams(words.hashes(), anchor_words).view(np.int64),
            (0, ngrams_per_window),
        )
        window_starts = np.flatnonzero(words.remaining >= window)
        anchors = reduce(
            np.minimum,
            (
                ngram_hashes[offset : offset + len(words)]
                for offset in range(ngrams_per_window)
            ),
        )[window_starts]
        text_indices = words.text_numbers[window_starts]
        # Periodic text can keep the same anchor indefinitely, so split long runs into passages of bounded size.
        run_lengths = np.diff(
            find_run_starts(anchors, text_indices), append=len(window_starts)
        )
        passage_starts = np.flatnonzero(
            concat_ranges(0, run_lengths) % ngrams_per_window == 0
        )
        anchors = anchors[passage_starts]
        text_indices = text_indices[passage_starts]
        doc_ids = chunk["doc_id"].to_numpy()[text_indices]
        yield pa.record_batch(
            {
                "anchor": anchors,
                "salt": _salts(anchors, doc_ids),
                "doc_id": doc_ids,
                "text_hash": chunk["text_hash"].to_numpy()[text_indices],
                "start": (
                    window_starts[passage_starts] - words.bounds[text_indices]
                ).astype(np.int32),
                "length": (
                    np.diff(passage_starts, append=len(window_starts)) + window - 1
                ).astype(np.int32),
            }
        )


def _salts(anchors: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Assign salt 0 to each anchor's first and last row by id in the chunk, and a unique salt to each interior row.

    Interior rows are always indexed and searched, so only two rows per chunk must be co-located, even for a hot anchor.
    """
    order = np.argsort(anchors)
    run_lengths = np.diff(find_run_starts(anchors[order]), append=len(order))
    hot_rows = order[np.repeat(run_lengths > 2, run_lengths)]
    hot_rows = hot_rows[np.lexsort((doc_ids[hot_rows], anchors[hot_rows]))]
    interior_rows = hot_rows[1:-1][anchors[hot_rows[:-2]] == anchors[hot_rows[2:]]]
    salts = np.zeros(len(anchors), np.int32)
    salts[interior_rows] = interior_rows + 1
    return salts


def _split_skewed_anchors(
    anchor_spans: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Split passages whose anchor would overload its shard into single windows with a null anchor."""
    skew_flags = anchor_spans.groupBy("anchor").agg(
        (F.count("*") > shard_passages // 4).alias("crowded")
    )
    flagged = anchor_spans.join(
        with_join_hint(stage_to_parquet(skew_flags.filter("crowded"), "crowded")),
        "anchor",
        "left",
    )
    start = F.col("start")
    length = F.col("length")
    is_skewed = F.col("crowded").isNotNull()
    return flagged.select(
        F.when(~is_skewed, F.col("anchor")).alias("anchor"),
        "doc_id",
        "text_hash",
        F.explode(
            F.sequence(
                start, F.when(is_skewed, start + length - window).otherwise(start)
            )
        ).alias("start"),
        F.when(is_skewed, window).otherwise(length).alias("length"),
        "later",
        "earlier",
    )


def _collect_spans_by_document(spans: DataFrame, name: str, *fields: str) -> DataFrame:
    """Collect spans into one array per document. Document length bounds each array; the table grows with the corpus."""
    aggregated = spans.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct(*fields)).alias(name)
    )
    return stage_to_parquet(
        aggregated.select(F.struct("doc_id", "text_hash").alias("key"), name), name
    ).hint("merge")


def _extract_passages(docs: DataFrame, anchor_spans: DataFrame) -> DataFrame:
    """Extract each passage's text and add its shard key, `route`: the anchor, or the text's hash if that is null."""
    by_document = _collect_spans_by_document(
        anchor_spans, "marks", "anchor", "start", "length", "later", "earlier"
    )
    docs_with_spans = docs.select(row_key().alias("key"), "text").join(
        by_document, "key"
    )
    tokenized = docs_with_spans.select(
        "key.*",
        "marks",
        F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0).alias("words"),
    )
    text = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    passages = tokenized.select("*", F.inline("marks")).withColumn("text", text)
    routing_columns = {
        "route": F.coalesce("anchor", F.xxhash64("text")),
        "serial": F.monotonically_increasing_id(),
    }
    return passages.withColumns(routing_columns).drop(
        "marks", "words", "anchor", "length"
    )


def _search_shards(passages: DataFrame, window: int, shard_passages: int) -> DataFrame:
    """Index each shard's distinct passages once, then search for the query passages in as many tasks as needed."""

    def build_index(source_passages: pa.Table) -> pa.Table:
        index = FmIndex.build(
            Words.split(source_passages["text"].combine_chunks()),
            source_passages["doc_id"].to_numpy(),
            window,
        )
        return pa.table(
            {"shard": source_passages["shard"][:1], "index": [index.to_bytes()]}
        )

    def search_index(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(queries) and len(shard)):
            return _build_span_table(queries, *np.zeros((3, 0), np.int64))
        return _find_earlier_matches(
            FmIndex.from_bytes(shard["index"][0].as_py()), queries
        )

    n_shards = passages.count() // shard_passages + 1
    sharded = passages.withColumn("shard", F.pmod(F.xxhash64("route"), F.lit(n_shards)))
    source_passages = (
        sharded.filter("later")
        .groupBy("shard", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    indexes = stage_to_parquet(
        source_passages.groupBy("shard").applyInArrow(
            build_index, "shard long, index binary"
        ),
        "fm-indexes",
    )
    candidates = sharded.filter("earlier")
    part_counts = candidates.groupBy("shard").agg(
        F.ceil(F.count("*") / shard_passages).alias("parts")
    )
    part_counts = with_join_hint(stage_to_parquet(part_counts, "loads"))
    index_replicas = indexes.join(part_counts, "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    salted_queries = candidates.join(part_counts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("serial"), F.col("parts"))
    )
    salted_queries = salted_queries.select(
        "shard", "part", "doc_id", "text_hash", "start", "text"
    ).groupBy("shard", "part")
    return salted_queries.cogroup(
        index_replicas.drop("parts").groupBy("shard", "part")
    ).applyInArrow(search_index, _SPAN_SCHEMA)


def _find_earlier_matches(index: FmIndex, queries: pa.Table) -> pa.Table:
    """Return the maximal spans of the query passages whose windows are indexed under a smaller document id."""
    words = Words.split(queries["text"].combine_chunks())
    starts, source_doc_ids = index.window_owners(words)
    passage_indices = words.text_numbers
    starts = starts[
        source_doc_ids < queries["doc_id"].to_numpy()[passage_indices[starts]]
    ]
    run_starts = find_run_starts(
        starts - np.arange(len(starts)), passage_indices[starts]
    )
    rows = passage_indices[starts[run_starts]]
    lengths = np.diff(run_starts, append=len(starts)) + index.window - 1
    return _build_span_table(
        queries, rows, starts[run_starts] - words.bounds[rows], lengths
    )


def _build_span_table(
    passages: pa.Table, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    starts = passages["start"].to_numpy()[rows] + offsets
    keys = {name: passages[name].take(rows) for name in ("doc_id", "text_hash")}
    return pa.table(
        {**keys, "start": starts.astype(np.int32), "length": lengths.astype(np.int32)}
    )


def _cut(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    words = Words.split(texts)
    flat_spans = spans.flatten()
    text_indices = words.text_numbers
    text_starts = words.bounds[
        lengths_to_group_ids(spans.value_lengths().fill_null(0).to_numpy())
    ]
    is_removed = np.zeros(len(words), bool)
    is_removed[
        concat_ranges(
            text_starts + flat_spans.field("start").to_numpy(),
            flat_spans.field("length").to_numpy(),
        )
    ] = True
    word_sizes = np.diff(words.starts)
    cleaned_texts = strings_from_buffers(
        words.spaced[np.repeat(~is_removed, word_sizes)],
        lengths_to_offsets(word_sizes * ~is_removed)[words.bounds],
    )
    run_starts = find_run_starts(is_removed, text_indices)
    span_starts = run_starts[is_removed[run_starts]]
    lengths = np.diff(run_starts, append=len(words))[is_removed[run_starts]]
    merged_spans = records(
        start=(span_starts - words.bounds[text_indices[span_starts]]).astype(np.int32),
        length=lengths.astype(np.int32),
    )
    return records(
        text=pc.ascii_rtrim(cleaned_texts, " ").cast(texts.type),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(is_removed)[words.bounds]),
        removed=build_list_array(merged_spans, text_indices[span_starts], len(texts)),
    )
