"""A generalised suffix automaton: the minimal automaton that accepts every substring of a set of symbol sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from riskward.llm.texts import find

ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Each state represents substrings with the same end positions. There are at most two states per input symbol."""

    edges: (
        np.ndarray
    )  # sorted transition keys: state in the high 32 bits, symbol in the low 32 bits
    targets: np.ndarray
    links: (
        np.ndarray
    )  # suffix links: the state of the longest suffix with more end positions
    lengths: np.ndarray  # length of each state's longest substring

    @classmethod
    def build(cls, sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
        transitions, links, lengths = [{}], [-1], [0]

        def add_state(outgoing: dict, link: int, length: int) -> int:
            transitions.append(outgoing)
            links.append(link)
            lengths.append(length)
            return len(transitions) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning if needed."""
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                return target
            links[target] = clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol], state = clone, links[state]
            return clone

        for sequence in sequences:
            last = ROOT
            for symbol in sequence:
                if symbol in transitions[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                state, last = last, add_state({}, ROOT, lengths[last] + 1)
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol], state = last, links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, symbol)

        edges = np.fromiter(
            (
                state << 32 | symbol
                for state, outgoing in enumerate(transitions)
                for symbol in outgoing
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int32,
        )
        order = edges.argsort()
        return cls(
            edges[order],
            targets[order],
            np.array(links, np.int32),
            np.array(lengths, np.int32),
        )

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, or -1 if there is no transition."""
        indices = find(self.edges, states.astype(np.int64) << 32 | symbols)
        indices[indices >= 0] = self.targets[indices[indices >= 0]]
        return indices

    def stream(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        edges, targets, links, lengths = map(
            memoryview, (self.edges, self.targets, self.links, self.lengths)
        )
        state, length = ROOT, 0
        for symbol in symbols:
            while True:
                index = bisect_left(edges, edge := state << 32 | symbol)
                if index < len(edges) and edges[index] == edge:
                    state, length = targets[index], length + 1
                    break
                if state == ROOT:
                    break
                state = links[state]
                length = lengths[state]
            yield state, length

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (including itself), or the root if there is none."""
        ancestors = np.where(
            is_marked,
            np.arange(len(is_marked), dtype=np.int32),
            np.maximum(self.links, ROOT),
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors
