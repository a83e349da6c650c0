"""Top-down alignment of two labelled, ordered trees.

Implements simple tree matching from Yang, "Identifying Syntactic Differences Between Two Programs"
(1991): two nodes can match if their labels are equal and their parents match. The children of a
matched pair are aligned in order to maximise the number of matched nodes.
"""

from itertools import product

import numpy as np


class Tree:
    """A tree with nodes in document order, parsed from ``<parent index> <label>`` lines."""

    def __init__(self, serialized: str):
        parents, self.labels = zip(
            *(line.split(" ", 1) for line in serialized.split("\n"))
        )
        self.parents = list(map(int, parents))
        self.children: list[list[int]] = [[] for _ in parents]
        self.sizes = [1] * len(parents)
        for node in range(1, len(parents)):
            self.children[self.parents[node]].append(node)
        for node in range(len(parents) - 1, 0, -1):
            self.sizes[self.parents[node]] += self.sizes[node]

    def __len__(self) -> int:
        return len(self.parents)

    def subtree(self, node: int) -> range:
        """Return the indices of a node and all its descendants."""
        return range(node, node + self.sizes[node])

    def shapes(self, shape_to_id: dict[tuple, int]) -> list[int]:
        """Return each node's shape ID, equal for identical subtrees interned in ``shape_to_id``."""
        shape_ids = [0] * len(self)
        for node in reversed(range(len(self))):
            shape = (
                self.labels[node],
                *(shape_ids[child] for child in self.children[node]),
            )
            shape_ids[node] = shape_to_id.setdefault(shape, len(shape_to_id))
        return shape_ids


class _SubtreeMatcher:
    """Counts matching nodes between subtrees, memoising the result for each pair of shapes."""

    def __init__(self, shape_to_id: dict[tuple, int]):
        self._shapes = list(shape_to_id)
        self._matched: dict[tuple[int, int], int] = {}
        for shape_id, (_, *children) in enumerate(self._shapes):
            self._matched[shape_id, shape_id] = 1 + sum(
                self._matched[child, child] for child in children
            )

    def n_matched(self, left_id: int, right_id: int) -> int:
        """Count matching nodes bottom-up, without recursion, so that tree depth is not limited."""
        if self._is_open(left_id, right_id):
            # A shape's ID is greater than its descendants' IDs, so sorted order is bottom-up.
            for pair in sorted(self._open_below(left_id, right_id)):
                (_, *left), (_, *right) = (self._shapes[shape_id] for shape_id in pair)
                self._matched[pair] = int(1 + self._best_totals(left, right)[-1])
        return self._matched.get((left_id, right_id), 0)

    def _is_open(self, left_id: int, right_id: int) -> bool:
        """Return whether two shapes have the same label and have not been compared yet."""
        has_same_label = self._shapes[left_id][0] == self._shapes[right_id][0]
        return has_same_label and (left_id, right_id) not in self._matched

    def _open_below(self, left_id: int, right_id: int) -> set[tuple[int, int]]:
        """Return this uncomputed pair and all uncomputed pairs that its result depends on."""
        visited = {(left_id, right_id)}
        stack = [(left_id, right_id)]
        while stack:
            for pair in product(
                *(set(self._shapes[shape_id][1:]) for shape_id in stack.pop())
            ):
                if pair not in visited and self._is_open(*pair):
                    visited.add(pair)
                    stack.append(pair)
        return visited

    def _best_totals(self, left: list[int], right: list[int]) -> np.ndarray:
        """Return the maximum match count between all of ``left`` and each prefix of ``right``."""
        unique_ids, codes = np.unique(np.array(right, np.int64), return_inverse=True)
        totals = np.zeros(len(right) + 1, np.int64)
        for left_id in left:
            scores = np.array(
                [self.n_matched(left_id, right_id) for right_id in unique_ids.tolist()],
                int,
            )
            totals[1:] = np.maximum.accumulate(
                np.maximum(totals[1:], totals[:-1] + scores[codes])
            )
        return totals

    def pairs(self, left: list[int], right: list[int]) -> list[tuple[int, int]]:
        """Return the index pairs of aligned siblings, using Hirschberg's linear-space algorithm."""
        if not (left and right):
            return []
        if left == right:
            return [(index, index) for index in range(len(left))]
        if len(left) == 1:
            scores = [self.n_matched(left[0], right_id) for right_id in right]
            return [(0, scores.index(max(scores)))] if any(scores) else []
        mid = len(left) // 2
        suffix_totals = self._best_totals(left[mid:][::-1], right[::-1])[::-1]
        split = int((self._best_totals(left[:mid], right) + suffix_totals).argmax())
        suffix_pairs = self.pairs(left[mid:], right[split:])
        return self.pairs(left[:mid], right[:split]) + [
            (i + mid, j + split) for i, j in suffix_pairs
        ]


def align(tree: Tree, other: Tree) -> dict[int, int]:
    """Map each matched node of ``tree`` to its counterpart in ``other``. The roots always match."""
    shape_to_id = {}
    shape_ids = tree.shapes(shape_to_id)
    other_shape_ids = other.shapes(shape_to_id)
    matcher = _SubtreeMatcher(shape_to_id)
    alignment = {}
    stack = [(0, 0)]
    while stack:
        node, other_node = stack.pop()
        alignment[node] = other_node
        children, other_children = tree.children[node], other.children[other_node]
        pairs = matcher.pairs(
            [shape_ids[child] for child in children],
            [other_shape_ids[child] for child in other_children],
        )
        stack += [(children[i], other_children[j]) for i, j in pairs]
    return alignment
