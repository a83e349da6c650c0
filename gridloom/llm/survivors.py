"""Online Viterbi decoding that emits each label as soon as later input can no longer change it."""

from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition with its output label, target state and cost."""

    label: object
    state: int
    cost: int


class _Node:
    """A reference-counted path node, referenced by its children or, for a leaf, by its survivor."""

    __slots__ = ("before", "label", "references")

    def __init__(self, parent: "_Node | None", label: object):
        self.before = parent
        self.label = label
        self.references = 1
        if parent:
            parent.references += 1

    def let_go(self) -> None:
        node = self
        while node:
            node.references -= 1
            node = None if node.references else node.before


class SurvivorPaths:
    """The minimum-cost path to each state, stored as a tree of reference-counted backpointers.

    When a step has only one live node, that node is an ancestor of all survivors, so its label is
    final and the step is removed from the tree. A survivor whose cost exceeds the best by more than
    ``beam_width`` can never become optimal, and is pruned so that it does not delay output.

    Ties are broken by the lexicographic order of the labels. Survivors are kept sorted by their
    full undecided suffixes, so a tie is resolved by the first position at which two paths differ,
    however far back, without a traceback.
    """

    def __init__(self, start: int, beam_width: int):
        self.costs = {start: 0}
        self._slack = beam_width
        self._tips: dict[int, _Node] = {}
        self._steps: deque[list[_Node]] = deque()

    def __len__(self) -> int:
        """Return the number of undecided steps."""
        return len(self._steps)

    def advance(self, transitions: Mapping[int, Sequence[Transition]]) -> list:
        """Advance one step and return the newly finalized labels.

        ``transitions`` maps each state to its outgoing transitions, which must be sorted by label.
        """
        best = {}
        for state, path_cost in self.costs.items():
            for label, target, cost in transitions[state]:
                if target not in best or path_cost + cost < best[target][0]:
                    best.pop(target, None)
                    best[target] = (path_cost + cost, state, label)
        max_cost = min(total for total, _, _ in best.values()) + self._slack
        prev_leaves = self._tips
        self.costs = {
            target: path[0] for target, path in best.items() if path[0] <= max_cost
        }
        self._tips = {
            target: _Node(prev_leaves.get(best[target][1]), best[target][2])
            for target in self.costs
        }
        self._steps.append(list(self._tips.values()))
        for leaf in prev_leaves.values():
            leaf.let_go()
        return self._coalesced()

    def _coalesced(self) -> list:
        labels = []
        while self._steps:
            ancestor, *other_nodes = (
                node for node in self._steps[0] if node.references
            )
            if other_nodes:
                break
            labels.append(ancestor.label)
            ancestor.before = None
            self._steps.popleft()
        return labels
