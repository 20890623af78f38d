"""Score texts with a log-bilinear language model trained on the full corpus.

Spark counts every word. The network predicts the most frequent words, an end-of-text token, and a single token for all
rare words, whose probability is split among them in proportion to their smoothed counts. Each task trains a replica of
the network on its own partition, and Spark averages the replicas after each training round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.llm.arrays import concat_ranges, splitmix64
from pricetrail.llm.batches import build_list_array, iter_chunks, records, text_udf
from pricetrail.llm.log_bilinear import LogBilinear
from pricetrail.llm.words import WHITESPACE_LOWERCASE_SPLIT_TABLE, Words

_RARE, _END, _FIRST_WORD = 0, 1, 2
# Suffix hash buckets. A rare context word is represented by its suffix, which hints at its language and word class.
_ENDINGS = 1024
_MAX_WORD_BYTES = 64
_CHUNK_BYTES = 4 << 20
# Training round boundaries, in sixteenths of the corpus. The short first round gives the replicas a shared warm start.
_STRETCHES = (0, 1, 16)
_FIRST_BATCH = 512
_BATCH_GROWTH = 32
_FULL_BATCH = 8192
_MODELS_PER_TASK = 8


@dataclass(frozen=True)
class Lexicon:
    """Training vocabulary and token statistics sent to every task.

    Attributes:
        words: A bounded number of the most frequent words, in descending order of frequency.
        counts: The corpus count of each word.
        n_modelled: The number of words that have their own output token in the network.
        n_texts: The number of training texts, which is also the number of end tokens.
        n_tokens: The number of training tokens, including end tokens.
        n_distinct: The number of distinct training tokens, including the end token.
        smoothing: The additive smoothing constant, also applied to unseen words.
    """

    words: pa.Array
    counts: np.ndarray
    n_modelled: int
    n_texts: int
    n_tokens: int
    n_distinct: int
    smoothing: float

    @property
    def total_mass(self) -> float:
        """The total smoothed count of all tokens plus one unseen word."""
        return self.n_tokens + self.smoothing * (self.n_distinct + 1)

    @property
    def masses(self) -> np.ndarray:
        """The smoothed count of each of the network's output tokens."""
        modelled_counts = np.concatenate(
            [[self.n_texts], self.counts[: self.n_modelled]]
        )
        rare_mass = (
            self.n_tokens
            - modelled_counts.sum()
            + self.smoothing * max(self.n_distinct + 1 - len(modelled_counts), 1)
        )
        return np.concatenate([[rare_mass], modelled_counts + self.smoothing])

    def encode(
        self, words: Words, ranks: np.ndarray, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as network contexts and target tokens, given each word's lexicon rank (-1 if absent)."""
        rare_indices = np.flatnonzero((ranks < 0) | (ranks >= self.n_modelled))
        starts = words.starts[rare_indices]
        stops = words.starts[rare_indices + 1]
        suffixes = np.zeros(len(rare_indices), np.int64)
        for offset in (2, 3, 4):
            suffixes = suffixes << 8 | words.spaced[np.maximum(stops - offset, starts)]
        input_ids, tokens = np.tile(ranks.astype(np.int32) + _FIRST_WORD, (2, 1))
        input_ids[rare_indices], tokens[rare_indices] = (
            _FIRST_WORD + self.n_modelled + splitmix64(suffixes) % _ENDINGS,
            _RARE,
        )
        input_ids, tokens = (
            np.insert(ids, words.bounds[1:], _END) for ids in (input_ids, tokens)
        )
        positions = concat_ranges(0, words.counts + 1)
        return (
            np.stack(
                [
                    np.where(positions > lag, np.roll(input_ids, lag + 1), _END)
                    for lag in range(context_size)
                ]
            ),
            tokens,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its lexicon, and a DataFrame of `word` and `count` for all out-of-lexicon words."""

    network: LogBilinear
    lexicon: Lexicon
    tail: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text, returning one row per input row. A null or empty text is a single end token.

        Columns: `doc_id`; `n_tokens`; `n_known`, the number of tokens seen in training; `score`, the model's log10
        probability of the text; and `base_score`, its log10 probability under a smoothed unigram baseline.
        """
        schema = "n_tokens long, n_known long, base_score double, score double, tail array<string>"
        partial_scores = text_udf(
            partial(_score_within_lexicon, self.network, self.lexicon),
            schema,
            _CHUNK_BYTES,
        )("text")
        partial_df = docs.select("doc_id", partial_scores.alias("partly")).select(
            "doc_id", "partly.*"
        )
        scored = stage_to_parquet(
            partial_df.withColumn("serial", F.monotonically_increasing_id()), "scores"
        )
        # The UDF treats out-of-lexicon words as unseen, so correct the scores using their actual counts.
        tail_matches = scored.select("serial", F.explode("tail").alias("word")).join(
            self.tail.hint("merge"), "word"
        )
        corrections = tail_matches.groupBy("serial").agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(F.col("count") / self.lexicon.smoothing + 1)).alias("gain"),
        )
        return scored.join(corrections.hint("merge"), "serial", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
            *(
                (F.col(score_col) + F.zeroifnull("gain")).alias(score_col)
                for score_col in ("base_score", "score")
            ),
        )


def train_language_model(
    docs: DataFrame,
    modelled_words: int = 4096,
    context_size: int = 3,
    embedding_dim: int = 16,
    smoothing: float = 0.1,
    lexicon_words: int = 1 << 17,
) -> LanguageModel:
    """Count the words in `docs`, then train for one epoch over all tokens.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. Every text, even a null one, gets an end token.
    Counts for at most `lexicon_words` words are sent to every task. The rest stay in a DataFrame joined during scoring.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    counts = stage_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    # Safe to collect: there is one row per distinct count, and n tokens yield fewer than sqrt(2n) distinct counts.
    count_histogram = (
        counts.groupBy("count").agg(F.count("*").alias("n_words")).toArrow()
    )
    frequencies, n_words = (
        column.to_numpy()
        for column in count_histogram.sort_by([("count", "descending")]).columns
    )
    is_frequent = F.col("count") > int(
        frequencies[np.cumsum(n_words) > lexicon_words].max(initial=0)
    )
    in_lexicon = is_frequent & (F.octet_length("word") <= _MAX_WORD_BYTES)
    top_words = (
        counts.filter(in_lexicon)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    n_texts = docs.count()
    lexicon = Lexicon(
        words=top_words["word"].combine_chunks(),
        counts=top_words["count"].to_numpy(),
        n_modelled=min(modelled_words, len(top_words)),
        n_texts=n_texts,
        n_tokens=int(frequencies @ n_words) + n_texts,
        n_distinct=int(n_words.sum()) + (n_texts > 0),
        smoothing=smoothing,
    )
    network = LogBilinear.untrained(
        lexicon.masses, len(lexicon.masses) + _ENDINGS, context_size, embedding_dim
    )
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(_STRETCHES[-1]))
    for start, stop in zip(_STRETCHES, _STRETCHES[1:]):
        network = _train(
            docs.select("text").filter(hash_bucket.between(start, stop - 1)),
            lexicon,
            network,
        )
    return LanguageModel(network, lexicon, counts.filter(~in_lexicon))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 2 * _CHUNK_BYTES):
        words, counts = (
            Words.split(chunk["text"], WHITESPACE_LOWERCASE_SPLIT_TABLE)
            .strings()
            .value_counts()
            .flatten()
        )
        yield pa.record_batch({"word": words.cast(chunk["text"].type), "count": counts})


def _train(texts: DataFrame, lexicon: Lexicon, network: LogBilinear) -> LogBilinear:
    """Train one replica per task and take their token-weighted average, using a tree aggregation with bounded fan-in."""

    def train_replica(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        replica = network.with_state(network.state)
        rng = np.random.default_rng(partition_id)
        n_tokens, batch_size = 0, _FIRST_BATCH
        for chunk in iter_chunks(batches):
            words = Words.split(chunk["text"], WHITESPACE_LOWERCASE_SPLIT_TABLE)
            contexts, tokens = lexicon.encode(
                words,
                words.numbers_in(lexicon.words[: lexicon.n_modelled]),
                replica.context,
            )
            pending = rng.permutation(len(tokens))
            while len(pending):
                batch_indices, pending = np.split(pending, [batch_size])
                replica.learn(
                    contexts.take(batch_indices, axis=1), tokens[batch_indices], rng
                )
                batch_size = min(batch_size + _BATCH_GROWTH, _FULL_BATCH)
            n_tokens += len(tokens)
        if n_tokens:
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "n_tokens": [n_tokens],
                    "state": [replica.state.tobytes()],
                }
            )

    def average_replicas(replicas: pa.Table) -> pa.Table:
        replicas = replicas.sort_by("task")
        weights = replicas["n_tokens"].to_numpy()
        states = (
            np.frombuffer(state.as_buffer(), np.float32) for state in replicas["state"]
        )
        mean = sum(
            state * weight for state, weight in zip(states, weights / weights.sum())
        ).astype(np.float32)
        return pa.table(
            {
                "task": replicas["group"][:1],
                "n_tokens": [weights.sum()],
                "state": [mean.tobytes()],
            }
        )

    replicas = stage_to_parquet(
        texts.mapInArrow(train_replica, "task long, n_tokens long, state binary"),
        "networks",
    )
    max_task_id = replicas.agg(F.max("task")).first()[0]
    if max_task_id is None:
        return network
    while max_task_id > 0:
        grouped = replicas.withColumn(
            "group", F.floor(F.col("task") / _MODELS_PER_TASK)
        ).groupBy("group")
        replicas, max_task_id = (
            grouped.applyInArrow(average_replicas, replicas.schema),
            max_task_id // _MODELS_PER_TASK,
        )
    return network.with_state(
        np.frombuffer(replicas.toArrow()["state"][0].as_buffer(), np.float32)
    )


def _score_within_lexicon(
    network: LogBilinear, lexicon: Lexicon, texts: pa.Array
) -> pa.Array:
    words = Words.split(texts, WHITESPACE_LOWERCASE_SPLIT_TABLE)
    ranks = words.numbers_in(lexicon.words)
    contexts, tokens = lexicon.encode(words, ranks, network.context)
    counts = np.insert(
        np.append(lexicon.counts, 0)[ranks], words.bounds[1:], lexicon.n_texts
    )
    log_masses = np.log10(counts + lexicon.smoothing)
    log_prob_given_token = log_masses - np.log10(lexicon.masses)[tokens]
    text_starts = words.bounds[:-1] + np.arange(len(texts))
    tail_indices = np.flatnonzero(ranks < 0)
    return records(
        n_tokens=words.counts + 1,
        n_known=np.add.reduceat(counts > 0, text_starts, dtype=np.int64),
        base_score=np.add.reduceat(
            log_masses - np.log10(lexicon.total_mass), text_starts
        ),
        score=np.add.reduceat(
            network.log_probabilities(contexts, tokens) / np.log(10)
            + log_prob_given_token,
            text_starts,
        ),
        tail=build_list_array(
            words.strings().take(tail_indices).cast(texts.type),
            words.text_numbers[tail_indices],
            len(texts),
        ),
    )
