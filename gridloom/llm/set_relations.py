"""Task-local set similarity join that uses relations between sets to skip work.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set
Relations in Exact Set Similarity Join" (VLDB 2017).
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from gridloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
)


class SetIndex:
    """Inverted index over token sets.

    Each set's tokens must be in the same global order, rarest first. Tokens unique to one set may
    be omitted: they still count towards ``sizes`` and occupy the first positions.

    Each posting list is split into blocks of equal-sized sets, and each block is sorted by the
    token's position within the set.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self.tokens = np.unique(tokens, return_inverse=True)[1]
        self.offsets = offsets
        self.sizes = sizes.astype(np.int64)
        self.threshold = threshold
        set_ids = offsets_to_row_indices(offsets)
        positions = ranges(self.sizes - np.diff(offsets), np.diff(offsets))
        order = np.lexsort([positions, self.sizes[set_ids], self.tokens])
        self._holders = set_ids[order]
        self._lists = run_offsets(self.tokens[order])
        self._blocks = run_offsets(self.tokens[order], self.sizes[self._holders])
        self._blocks_of_token = self._blocks.searchsorted(self._lists)
        self._block_and_position = (
            offsets_to_row_indices(self._blocks) << 32 | positions[order]
        )

    def tokens_of(self, set_id: int) -> np.ndarray:
        """Return the indexed tokens of a set."""
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def prefix_of(self, set_id: int) -> np.ndarray:
        """Return a set's prefix, which shares at least one token with every similar set."""
        tokens = self.tokens_of(set_id)
        min_overlap = math.ceil(int(self.sizes[set_id]) * self.threshold)
        return tokens[: max(len(tokens) - min_overlap + 1, 0)]

    def holders_of(self, token: int) -> np.ndarray:
        """Return a token's posting list: the ids of the sets that contain it."""
        return self._holders[self._lists[token] : self._lists[token + 1]]

    def needed_overlap(self, size: int, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
        num, denom = self.threshold.as_integer_ratio()
        return (num * (sizes + size) + num + denom - 1) // (num + denom)

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the sets that pass the prefix and positional filters for the given set.

        All sets in a block require the same overlap, so once one fails the positional filter, the
        rest of the block is skipped without being read.
        """
        size = self.sizes[set_id]
        prefix = self.prefix_of(set_id)
        n_blocks = self._blocks_of_token[prefix + 1] - self._blocks_of_token[prefix]
        blocks = ranges(self._blocks_of_token[prefix], n_blocks)
        n_remaining = np.repeat(
            len(self.tokens_of(set_id)) - np.arange(len(prefix)), n_blocks
        )
        block_sizes = self.sizes[self._holders[self._blocks[blocks]]]
        min_overlap = self.needed_overlap(size, block_sizes)
        is_feasible = min_overlap <= np.minimum(n_remaining, block_sizes)
        blocks = blocks[is_feasible]
        last_position = (block_sizes - min_overlap)[is_feasible]
        starts = self._blocks[blocks]
        stops = self._block_and_position.searchsorted(
            blocks << 32 | last_position, "right"
        )
        return np.flatnonzero(
            np.bincount(self._holders[ranges(starts, stops - starts)])
        )

    def answers(self, probe_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set id in ``probe_mask`` with a mask of its similar sets, including itself.

        Only pivots probe the index. A set that differs little from a pivot reuses the pivot's
        overlap counts, adjusted using the posting lists of the tokens in which the two differ.
        """
        pending = probe_mask.copy()
        for pivot in np.flatnonzero(probe_mask).tolist():
            if not pending[pivot]:
                continue
            pending[pivot] = False
            pivot_tokens = self.tokens_of(pivot)
            candidates = self.candidates(pivot)
            lengths = self.offsets[candidates + 1] - self.offsets[candidates]
            is_shared = np.isin(
                self.tokens[ranges(self.offsets[candidates], lengths)],
                pivot_tokens,
                kind="table",
            )
            overlaps = row_sums(is_shared.astype(np.int32), lengths_to_offsets(lengths))
            is_similar = np.zeros(len(self.sizes), bool)
            is_similar[candidates] = overlaps >= self.needed_overlap(
                self.sizes[pivot], self.sizes[candidates]
            )
            yield pivot, is_similar
            neighbors = candidates[
                pending[candidates]
                & (len(pivot_tokens) + lengths - 2 * overlaps < lengths)
            ]
            if len(neighbors):
                pending[neighbors] = False
                yield from self._derived_answers(pivot_tokens, neighbors)

    def _derived_answers(
        self, pivot_tokens: np.ndarray, neighbors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        pivot_set = set(pivot_tokens.tolist())
        pivot_overlaps = self._times_held(pivot_set)
        for neighbor in neighbors.tolist():
            tokens = set(self.tokens_of(neighbor).tolist())
            overlaps = (
                pivot_overlaps
                + self._times_held(tokens - pivot_set)
                - self._times_held(pivot_set - tokens)
            )
            yield neighbor, overlaps >= self.needed_overlap(
                self.sizes[neighbor], self.sizes
            )

    def _times_held(self, tokens: set[int]) -> np.ndarray:
        """Count how many of the given tokens each set contains."""
        posting_lists = [self._holders[:0], *map(self.holders_of, tokens)]
        return np.bincount(np.concatenate(posting_lists), minlength=len(self.sizes))
