"""Exact set containment join between text blocks and templates, based on PPJoin (Xiao et al., 2008).

Token IDs are assigned by ascending frequency, and each set is sorted by ID. To reach the containment threshold, a block
must contain one of the template's first few tokens (prefix filter), be large enough (length filter), and have enough
tokens left after the first shared one (positional filter). Only candidate pairs that pass all three are verified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricetrail.llm.arrays import (
    between,
    lengths_to_offsets,
    distinct,
    lengths_to_group_ids,
    concat_ranges,
)

_TOKEN_BITS = 32


@dataclass(frozen=True)
class TokenSets:
    """Token sets in CSR layout: `tokens` concatenates the sorted sets, and `bounds` holds their offsets."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def gather(cls, set_ids: np.ndarray, tokens: np.ndarray, n_sets: int) -> TokenSets:
        """Build sets from (set ID, token) pairs, dropping duplicates."""
        pairs = distinct(set_ids << _TOKEN_BITS | tokens)
        return cls(
            pairs & ((1 << _TOKEN_BITS) - 1),
            lengths_to_offsets(np.bincount(pairs >> _TOKEN_BITS, minlength=n_sets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def overlaps(
        self, set_ids: np.ndarray, other: TokenSets, other_ids: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size of each set in `set_ids` with the corresponding `other_ids` set in `other`."""
        pair_ids = lengths_to_group_ids(self.sizes[set_ids])
        sizes = self.sizes[set_ids]
        probe_keys = (
            other_ids[pair_ids] << _TOKEN_BITS
            | self.tokens[concat_ranges(self.bounds[set_ids], sizes)]
        )
        matches, _ = between(
            lengths_to_group_ids(other.sizes) << _TOKEN_BITS | other.tokens,
            probe_keys,
            probe_keys + 1,
        )
        return np.bincount(pair_ids[matches], minlength=len(set_ids))


class PrefixIndex:
    """An inverted index over the prefix tokens of each template."""

    def __init__(
        self, templates: TokenSets, threshold: float, template_ids: np.ndarray
    ) -> None:
        """Index the templates in `template_ids` for a containment `threshold`. Each must have at least one token."""
        self._templates = templates
        self._required = np.maximum(
            np.ceil(templates.sizes * threshold - 1e-9), 1
        ).astype(np.int64)
        prefix_lengths = (templates.sizes - self._required + 1)[template_ids]
        tokens = templates.tokens[
            concat_ranges(templates.bounds[template_ids], prefix_lengths)
        ]
        order = np.argsort(tokens, kind="stable")
        self.tokens = tokens[order]
        self._template_of = np.repeat(template_ids, prefix_lengths)[order]
        self._places = concat_ranges(0, prefix_lengths)[order]

    def join(self, blocks: TokenSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block ID, template ID and template containment ratio of every pair at or above the threshold."""
        probes, postings = between(self.tokens, blocks.tokens, blocks.tokens + 1)
        block_ids, template_ids = (
            lengths_to_group_ids(blocks.sizes)[probes],
            self._template_of[postings],
        )
        _, first_idx = np.unique(
            block_ids << _TOKEN_BITS | template_ids, return_index=True
        )
        probes, postings, block_ids, template_ids = (
            array[first_idx] for array in (probes, postings, block_ids, template_ids)
        )

        sizes = self._templates.sizes
        min_overlap = self._required[template_ids]
        is_large_enough = blocks.sizes[block_ids] >= min_overlap
        max_overlap = np.minimum(
            blocks.bounds[block_ids + 1] - probes,
            sizes[template_ids] - self._places[postings],
        )
        block_ids, template_ids = (
            array[is_large_enough & (max_overlap >= min_overlap)]
            for array in (block_ids, template_ids)
        )

        overlap = self._templates.overlaps(template_ids, blocks, block_ids)
        is_match = overlap >= self._required[template_ids]
        return (
            block_ids[is_match],
            template_ids[is_match],
            (overlap / sizes[template_ids])[is_match],
        )
