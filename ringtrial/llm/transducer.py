"""A minimal acyclic transducer from sorted terms to their ordinals."""

from __future__ import annotations

from collections.abc import Iterable


class Transducer:
    """Maps each term to its place in the sorted list that it was built from.

    Terms share the states of common beginnings and of common endings.  A step
    carries how many terms come before those it leads to, so the steps of a term
    add up to its ordinal.
    """

    def __init__(self, terms: Iterable[bytes]):
        """``terms``: distinct, in byte order."""
        self.steps: list[dict[int, tuple[int, int]]] = []  # per state: byte -> (terms before, next state)
        self.final: list[bool] = []
        self._sizes: list[int] = []  # terms that end at or beyond a state
        self._known: dict[tuple, int] = {}
        path, last = [(False, [])], b""  # the last term's states, which can still change
        for term in terms:
            shared = 0
            while shared < len(last) and shared < len(term) and last[shared] == term[shared]:
                shared += 1
            self._settle(path, last, shared)
            path += [(False, []) for _ in term[shared:]]
            path[-1] = True, path[-1][1]
            last = term
        self._settle(path, last, 0)
        self.start = self._state(*path[0])
        del self._known, self._sizes

    def _settle(self, path: list[tuple[bool, list]], last: bytes, depth: int) -> None:
        """Fix the last term's states below ``depth``; equal ones become one."""
        while len(path) - 1 > depth:
            state = self._state(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    def _state(self, final: bool, edges: list[tuple[int, int]]) -> int:
        key = final, *edges
        if key not in self._known:
            before, steps = int(final), {}
            for byte, state in edges:
                steps[byte] = before, state
                before += self._sizes[state]
            self._known[key] = len(self.steps)
            self.steps.append(steps)
            self.final.append(final)
            self._sizes.append(before)
        return self._known[key]

    def ordinal(self, term: bytes) -> int | None:
        """The term's place in the list, from 0; None if it is not there."""
        state, place = self.start, 0
        for byte in term:
            step = self.steps[state].get(byte)
            if step is None:
                return None
            place += step[0]
            state = step[1]
        return place if self.final[state] else None
