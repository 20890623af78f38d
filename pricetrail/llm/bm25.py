"""A BM25 inverted index that finds all items meeting their score threshold with block-max WAND (Ding and Suel, 2011).

Blocks cover fixed item ranges, and each posting list stores its maximum score per block. A query skips blocks whose
maximum scores sum to less than the threshold and runs WAND pivoting on the rest. Cursor updates are vectorized across
all queries in a batch.
"""

from __future__ import annotations

import numpy as np

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    find_run_starts,
)

_K1, _B = 1.2, 0.75
_BLOCK_ITEMS = 8
_MAX_CURSORS = 1_000_000
# Scores are normalized by each item's threshold. The tolerance stops rounding errors from dropping borderline items.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-7


def build_bm25_postings(
    terms: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build BM25 postings from a flattened array of terms and the length of each item.

    Returns the term, item and BM25 score of each posting, sorted by term and item, and the posting index of each token.
    """
    n_items = len(lengths)
    posting_keys, posting_idx = np.unique(
        terms * n_items + lengths_to_group_ids(lengths), return_inverse=True
    )
    term, item = np.divmod(posting_keys, n_items)
    term_freq = np.bincount(posting_idx)
    doc_freq = np.bincount(term)[term]
    idf = np.log(1 + (n_items - doc_freq + 0.5) / (doc_freq + 0.5))
    saturation = term_freq + _K1 * (1 - _B + _B * lengths[item] / lengths.mean())
    return term, item, idf * term_freq * (_K1 + 1) / saturation, posting_idx


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks and stores each block's maximum score."""

    def __init__(
        self,
        term: np.ndarray,
        item: np.ndarray,
        score: np.ndarray,
        thresholds: np.ndarray,
        n_terms: int,
    ):
        """Build the index from postings sorted by term and item, with one positive threshold per item."""
        self._thresholds = thresholds
        self._item = item
        self._share = score / thresholds[item]
        block_starts = find_run_starts(term, item // _BLOCK_ITEMS)
        self._block_bounds = np.append(block_starts, len(item))
        self._block_max = np.maximum.reduceat(self._share, block_starts)
        self._block_range = item[block_starts] // _BLOCK_ITEMS
        self._term_bounds = lengths_to_offsets(
            np.bincount(term[block_starts], minlength=n_terms)
        )
        # Bitmap of the items in each block. A popcount lets a cursor seek to any item in constant time.
        self._block_items = np.bitwise_or.reduceat(
            1 << item % _BLOCK_ITEMS, block_starts
        )

    def search(
        self, query: np.ndarray, term: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, item and score of each hit. The (query, term) pairs must be unique and sorted by query."""
        n_blocks = np.diff(self._term_bounds)[term]
        if n_blocks.sum() > _MAX_CURSORS and query[0] != query[-1]:
            mid = np.searchsorted(query, (query[0] + query[-1] + 1) // 2)
            partial_results = self.search(query[:mid], term[:mid]), self.search(
                query[mid:], term[mid:]
            )
            return tuple(map(np.concatenate, zip(*partial_results)))
        block = concat_ranges(self._term_bounds[term], n_blocks)
        n_ranges = len(self._thresholds) // _BLOCK_ITEMS + 1
        group_keys, group = np.unique(
            np.repeat(query, n_blocks) * n_ranges + self._block_range[block],
            return_inverse=True,
        )
        is_candidate = (
            np.bincount(group, self._block_max[block]) >= _THRESHOLD_TOLERANCE_FACTOR
        )[group]
        group, item, norm_score = self._wand(group[is_candidate], block[is_candidate])
        return group_keys[group] // n_ranges, item, norm_score * self._thresholds[item]

    def _wand(self, group: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run WAND for each (query, item range) group, given the group and block of each cursor."""
        pos = self._block_bounds[block]
        hits = [(group[:0], group[:0], np.zeros(0))]
        while len(pos):
            order = np.argsort(group * len(self._thresholds) + self._item[pos])
            group = group[order]
            block = block[order]
            pos = pos[order]
            starts = find_run_starts(group)
            n_cursors = np.diff(starts, append=len(group))
            # The pivot is the first item at which the cumulative score upper bound reaches the threshold.
            upper_bounds = np.cumsum(self._block_max[block])
            pivot_idx = np.searchsorted(
                upper_bounds,
                upper_bounds[starts]
                - self._block_max[block[starts]]
                + _THRESHOLD_TOLERANCE_FACTOR,
            )
            has_pivot = pivot_idx < starts + n_cursors
            active_groups = group[starts[has_pivot]]
            pivot = self._item[pos[pivot_idx[has_pivot]]]
            n_cursors = n_cursors[has_pivot]
            cursors = concat_ranges(starts[has_pivot], n_cursors)
            active_idx = lengths_to_group_ids(n_cursors)
            group, block = group[cursors], block[cursors]

            pivot_bit = (1 << pivot % _BLOCK_ITEMS)[active_idx]
            item_bitmap = self._block_items[block]
            pos = self._block_bounds[block] + np.bitwise_count(
                item_bitmap & (pivot_bit - 1)
            )
            on_pivot = item_bitmap & pivot_bit != 0
            norm_score = np.bincount(
                active_idx[on_pivot], self._share[pos[on_pivot]], len(pivot)
            )
            hits.append(
                (
                    active_groups[norm_score >= _THRESHOLD_TOLERANCE_FACTOR],
                    pivot[norm_score >= _THRESHOLD_TOLERANCE_FACTOR],
                    norm_score[norm_score >= _THRESHOLD_TOLERANCE_FACTOR],
                )
            )
            pos += on_pivot
            has_next = pos < self._block_bounds[block + 1]
            group = group[has_next]
            block = block[has_next]
            pos = pos[has_next]
        return tuple(map(np.concatenate, zip(*hits)))
