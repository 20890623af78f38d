"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted by Spark over all training documents. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them at zero. Probabilities are then
calibrated by temperature scaling on a held-out split of the sample.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import find_run_starts
from pricetrail.llm.batches import iter_chunk_slices, iter_chunks, records, text_udf
from pricetrail.llm.rows import with_struct_fields
from pricetrail.llm.samples import SampleLimit

UNDETERMINED = "und"

_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
# Present in every text that has a letter, so its document frequency counts them and its weights are the intercepts.
_BIAS_FEATURE = _N_FEATURES
_CALIBRATE_ONE_IN = 5
# Several arrays have one element per character, and this chunk size keeps them in the CPU cache.
_CHUNK_BYTES = 1 << 16

_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: list[_Example], labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a features-by-classes weight matrix by minimising softmax loss on (feature indices, values) examples."""
        z, grad_sq_sum = np.zeros((2, *shape), np.float32)
        for _ in range(self.epochs):
            for (features, values), label in zip(examples, labels):
                prev_z = z.take(features, axis=0)
                prev_sq_sum = grad_sq_sum.take(features, axis=0)
                weights = self._weights(prev_z, prev_sq_sum)
                error = _softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                grad_sq_sum[features] = new_sq_sum = prev_sq_sum + gradient**2
                z[features] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                    / self.alpha
                    * weights
                )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier. Its size is bounded by the fixed number of hashed features times the number of languages.

    Attributes:
        languages: The labels that were learned.
        idf: The inverse document frequency of each feature.
        slots: Each feature's row in `weights`, or -1 if all its weights are zero.
        weights: One row per feature with a nonzero weight, and one column per language.
        temperature: The divisor applied to the logits for calibration.
    """

    languages: list[str]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of the whole `text`, and `score`, its calibrated probability.

        A text that is null or has no letters is labelled `und` with score 0, as is every text if no language was
        learned. Ties go to the language that sorts first.
        """
        return with_struct_fields(docs, self._prediction())

    def keep_recognised(
        self, docs: DataFrame, min_score: float = 0.5, wanted: Iterable[str] = ()
    ) -> DataFrame:
        """Keep documents predicted as a `wanted` language (default: any learned one) with at least `min_score`."""
        prediction = self._prediction()
        is_wanted = prediction["lang_pred"].isin(list(wanted) or self.languages)
        return docs.filter(is_wanted & (prediction["score"] >= min_score))

    def _prediction(self) -> Column:
        return text_udf(self._predict, "lang_pred string, score double", _CHUNK_BYTES)(
            "text"
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            rows, features, values = _compute_tf_idf(texts, self.idf)
            rows_with_letters, weight_idx = rows[features == _BIAS_FEATURE], self.slots[
                features
            ].astype(np.int64)
            rows, weight_idx, values = (
                array.compress(weight_idx >= 0) for array in (rows, weight_idx, values)
            )
            logits = np.stack(
                [
                    np.bincount(rows, column[weight_idx] * values, len(texts))
                    for column in self.weights.T
                ],
                1,
            )
            probabilities = _softmax(logits[rows_with_letters] / self.temperature)
            predictions[rows_with_letters], scores[rows_with_letters] = (
                probabilities.argmax(axis=1),
                probabilities.max(axis=1),
            )
        return records(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=scores,
        )


def train_language_identifier(
    docs: DataFrame, sample_limit: SampleLimit = SampleLimit(), optimiser: Ftrl = Ftrl()
) -> LanguageIdentifier:
    """Train a classifier on the documents that have a non-null `lang` and at least one letter in `text`."""
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    idf = _compute_idf(valid_docs)
    feature_to_row = np.full(len(idf), -1, np.int32)
    sample = sample_limit.collect(
        sample_limit.thin(
            valid_docs.select("text", F.col("lang").cast("string").alias("label"))
        )
    )
    if sample is None:
        return LanguageIdentifier(
            [], idf, feature_to_row, np.zeros((0, 0), np.float32), 1.0
        )

    languages, labels = np.unique(
        sample["label"].to_numpy(zero_copy_only=False), return_inverse=True
    )
    observed_features, examples = _build_examples(sample["text"], idf)
    is_holdout = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == language)[
                _CALIBRATE_ONE_IN - 1 :: _CALIBRATE_ONE_IN
            ]
        ] = True
    train_set, holdout_set = (
        [examples[i] for i in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    weights = optimiser.fit(
        train_set, labels[~is_holdout], (len(observed_features), len(languages))
    )
    logits = np.array([values @ weights[features] for features, values in holdout_set])
    is_nonzero = weights.any(axis=1)
    feature_to_row[observed_features[is_nonzero]] = np.arange(is_nonzero.sum())
    temperature = fit_temperature(logits, labels[is_holdout])
    return LanguageIdentifier(
        list(languages), idf, feature_to_row, weights[is_nonzero], temperature
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling, to avoid overconfidence on a small sample with no misclassifications.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        return -(
            targets * np.log(_softmax(logits.astype(np.float64) / temperature) + 1e-300)
        ).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_N_FEATURES + 1, np.int64)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            np.add.at(totals, _count_ngrams(chunk["text"])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n_docs": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, n_docs long"
    )
    doc_freqs = (
        partial_counts.groupBy("feature").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    n_docs = np.zeros(_N_FEATURES + 1)
    n_docs[doc_freqs["feature"].to_numpy()] = doc_freqs["n_docs"].to_numpy()
    return (1 + np.log((1 + n_docs[_BIAS_FEATURE]) / (1 + n_docs))).astype(np.float32)


def _build_examples(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, list[_Example]]:
    """Return the observed feature IDs and each text's sparse TF-IDF vector, reindexed to those features."""
    vectors, is_observed = [], np.zeros(len(idf), bool)
    for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
        rows, features, values = _compute_tf_idf(texts[chunk_slice], idf)
        is_observed[features] = True
        split_points = np.searchsorted(
            rows, np.arange(1, chunk_slice.stop - chunk_slice.start)
        )
        vectors += zip(
            np.split(features.astype(np.int32), split_points),
            np.split(values, split_points),
        )
    compact_ids = np.cumsum(is_observed, dtype=np.int32) - 1
    return np.flatnonzero(is_observed), [
        (compact_ids[features], values) for features, values in vectors
    ]


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency, in COO format (rows, features, values)."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(np.bincount(rows, values**2, len(texts))).astype(np.float32)
    return rows, features, values / norms[rows]


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed character 1- to 3-grams, including word boundaries, in one chunk as (rows, features, counts)."""
    padded = [
        f" {(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").astype(
        np.int64
    )
    row_prefixes = np.arange(len(padded), dtype=np.uint32) << (_FEATURE_BITS + 1)
    key_prefixes = np.repeat(row_prefixes, [len(text) for text in padded])[1:-1]
    case_folded = _build_case_fold_table(code_points).take(code_points)
    prev_chars = case_folded[:-2]
    chars = case_folded[1:-1]
    next_chars = case_folded[2:]
    unigrams = chars * np.uint32(0x9E3779B1)
    bigrams = (unigrams + prev_chars + 1) * np.uint32(0x85EBCA6B)
    trigrams = (bigrams + next_chars + 1) * np.uint32(0xC2B2AE35)
    word_char_pos = np.flatnonzero(chars > 0)
    keys = [
        (hashes >> (32 - _FEATURE_BITS) | key_prefixes).take(word_char_pos)
        for hashes in (unigrams, bigrams, trigrams)
    ]
    has_letter = [any(map(str.isalpha, text)) for text in padded]
    keys = np.sort(np.concatenate([*keys, row_prefixes[has_letter] | _BIAS_FEATURE]))
    run_starts = find_run_starts(keys)
    unique_keys = keys[run_starts].astype(np.int64)
    return (
        unique_keys >> (_FEATURE_BITS + 1),
        unique_keys & (2 * _N_FEATURES - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _build_case_fold_table(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table that lowercases the letters and combining marks in `code_points` and maps the rest to 0."""
    is_observed = np.zeros(code_points.max() + 1, bool)
    is_observed[code_points] = True
    table = np.zeros(len(is_observed), np.uint32)
    for code_point in np.flatnonzero(is_observed).tolist():
        if unicodedata.category(character := chr(code_point))[0] in "LM":
            table[code_point] = ord(character.lower()[0])
    return table
