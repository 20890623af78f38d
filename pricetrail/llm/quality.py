"""A multiple-instance quality classifier that treats documents as bags of passages and trains on document labels.

Attention pooling lets a few low-quality passages determine a long document's score, and identifies those passages.
Training uses a bounded sample of the labels. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import (
    hash_ngrams,
    lengths_to_group_ids,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from pricetrail.llm.attention import Bags, GatedAttention
from pricetrail.llm.batches import (
    build_list_array,
    iter_chunk_slices,
    records,
    text_udf,
)
from pricetrail.llm.rows import with_struct_fields
from pricetrail.llm.samples import SampleLimit
from pricetrail.llm.words import Words

# ASCII character classes. All other bytes fall into one additional class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    ".",
    ",;:",
    "!?",
    "'\"`",
    "()[]{}<>",
    "-_/\\",
    "|~^=+",
    "#$%&*@",
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_LENGTH_BINS, _WORD_BITS = 12, 8
# Scale down the many hashed word features, which the network would otherwise use to overfit noisy labels.
_WORD_SCALE = 0.25
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted network, the feature means used to centre its inputs, and the maximum passage length in words."""

    network: GatedAttention
    centre: np.ndarray
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1 given the full `text`, and the per-passage `attention` weights.

        A text that is null or has no words is scored as one empty passage.
        """
        return with_struct_fields(
            docs,
            text_udf(
                self._score, "score double, attention array<double>", _CHUNK_BYTES
            )("text"),
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts, self.passage_words)
        result = self.network.forward(Bags(bags.features - self.centre, bags.sizes))
        attention = build_list_array(
            pa.array(result.attention), lengths_to_group_ids(bags.sizes), len(texts)
        )
        return records(score=result.probability, attention=attention)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = SampleLimit(),
    passage_words: int = 64,
) -> QualityClassifier:
    """Train a classifier to predict the 0/1 column `label_col` of `labels` from document text, joined on `doc_id`.

    Other label values, nulls and labels with no matching document are ignored. Rows are deduplicated, and a document
    with both labels yields one example per class. With no training examples, every score is 0.5.
    """
    valid_labels = labels.filter(
        F.col(label_col).cast("double").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = sample_limit.thin(
        valid_labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    )
    # Safe to broadcast: at most `sample_limit.max_rows` rows of four numeric columns.
    sample = sample_limit.collect(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    if sample is None:
        feature_means = extract_passage_features(
            pa.array([""]), passage_words
        ).features[0]
        return QualityClassifier(
            GatedAttention.untrained(len(feature_means)), feature_means, passage_words
        )
    texts = sample["text"]
    parts = [
        extract_passage_features(texts[chunk], passage_words)
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
    ]
    bags = Bags(
        np.vstack([part.features for part in parts]),
        np.concatenate([part.sizes for part in parts]),
    )
    feature_means = bags.features.mean(axis=0)
    bags.features[:] -= feature_means
    network = GatedAttention.fit(
        bags, sample["label"].to_numpy(), sample["weight"].to_numpy()
    )
    return QualityClassifier(network, feature_means, passage_words)


def extract_passage_features(texts: pa.Array, passage_words: int) -> Bags:
    """Split each text into passages of nearly equal length and compute a feature vector for each.

    Features are square roots of the relative frequencies of character classes, word lengths, hashed words, and words
    that repeat the previous word, repeat within the passage, or start a trigram that is repeated in the document.
    """
    words = Words.split(texts)
    bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
    n_words = np.repeat(words.counts, bag_sizes)
    n_passages = np.repeat(bag_sizes, bag_sizes)
    lengths = n_words // n_passages + (
        concat_ranges(0, bag_sizes) < n_words % n_passages
    )
    passage_ids = lengths_to_group_ids(lengths)
    word_bytes = np.diff(words.starts)
    hashes = words.hashes()

    def compute_sqrt_frequencies(
        group_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            group_ids * n_bins + bins, minlength=len(lengths) * n_bins
        ).astype(np.float32)
        counts = counts.reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    char_classes = np.frombuffer(
        words.spaced.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    repeat_masks = (
        (hashes == np.roll(hashes, 1)) & (words.places > 0),
        _is_duplicated(hashes ^ splitmix64(passage_ids)),
        _flag_repeated_trigrams(words, hashes),
    )
    features = [
        compute_sqrt_frequencies(
            np.repeat(passage_ids, word_bytes), char_classes, len(_CHAR_CLASSES) + 1
        ),
        compute_sqrt_frequencies(
            passage_ids, np.minimum(word_bytes - 2, _LENGTH_BINS - 1), _LENGTH_BINS
        ),
        compute_sqrt_frequencies(
            passage_ids, (hashes >> (64 - _WORD_BITS)).view(np.int64), 1 << _WORD_BITS
        )
        * _WORD_SCALE,
        *(
            compute_sqrt_frequencies(passage_ids, is_repeat, 2)[:, 1:]
            for is_repeat in repeat_masks
        ),
        np.sqrt(lengths / passage_words).astype(np.float32)[:, None],
    ]
    return Bags(np.hstack(features), bag_sizes)


def _flag_repeated_trigrams(words: Words, hashes: np.ndarray) -> np.ndarray:
    mask = words.remaining >= 3
    mask[mask] = _is_duplicated(
        (hash_ngrams(hashes, 3) ^ splitmix64(words.text_numbers))[mask]
    )
    return mask


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    run_lengths = np.diff(find_run_starts(keys[order]), append=len(keys))
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_duplicate
