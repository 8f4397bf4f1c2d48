"""A deterministic finite automaton that accepts exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The DFA
starts as one state with an arc for each byte. Each merge of ``u`` and ``v`` then updates it:
wherever ``u`` can be read, a new arc ``uv`` leads to the state after ``v``, and ``u`` now leads to
a copy of its old target without the arc ``v``. Each word has exactly one accepted tokenization.

Nearly every state has nearly every arc, so states store only their missing arcs. Tokens are
numbered so that the arcs a merge removes, ``v`` and its later right extensions, form one range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

_NONE = -1
Merge = tuple[bytes, bytes]


class TokenAutomaton(NamedTuple):
    """DFA lookup tables by token id. All arcs with the same label lead to that label's ``target``."""

    # Each state is a slice of ``gaps``, alternating the start and stop of each range of missing arcs.
    gaps: array
    state_bounds: array
    target: array
    number: array
    length: array
    # For each label, the longest label that is a proper prefix of it.
    shorter: array
    # Maps each prefix of any label to the longest label that the prefix starts with.
    longest: dict[bytes, int]

    def has_arc(self, state: int, token: int) -> bool:
        """Return whether ``state`` has an arc labelled ``token``. The start state is 0."""
        start = self.state_bounds[state]
        stop = self.state_bounds[state + 1]
        return bisect_right(self.gaps, self.number[token], start, stop) % 2 == 0

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids along the unique accepted path for ``word``.

        Longer tokens are tried first. At most one path matches any prefix, so backtracking never
        reaches the same position twice and encoding runs in linear time.
        """
        _, _, target, _, length, shorter, longest = self
        path, state, pos, n_bytes = [], 0, 0, len(word)
        while pos < n_bytes:
            for stop in range(pos + 1, n_bytes + 1):
                if (candidate := longest.get(word[pos:stop])) is None:
                    break
                token = candidate
            while not self.has_arc(state, token):
                while (token := shorter[token]) == _NONE:
                    token = path.pop()
                    pos -= length[token]
                    state = target[path[-1]] if path else 0
            path.append(token)
            pos += length[token]
            state = target[token]
        return path


def _assign_token_ranges(
    merges: Sequence[Merge],
) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Assign each token a range covering itself, then its right extensions, latest merge first."""
    subtree_size = {bytes([code]): 1 for code in range(256)}
    range_start, alphabet = {}, list(subtree_size)
    for left, right in merges:
        if (
            left not in subtree_size
            or right not in subtree_size
            or left + right in subtree_size
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} is repeated or comes too early"
            )
        subtree_size[left + right] = 1
    for left, right in reversed(merges):
        subtree_size[left] += subtree_size[left + right]
    offset = 0
    for token in alphabet:
        range_start[token], offset = offset, offset + subtree_size[token]
    unassigned_stop = {
        token: range_start[token] + subtree_size[token] for token in alphabet
    }
    for left, right in merges:
        unassigned_stop[left + right] = unassigned_stop[left]
        range_start[left + right] = unassigned_stop[left] = (
            unassigned_stop[left] - subtree_size[left + right]
        )
    return range_start, {
        token: range_start[token] + subtree_size[token] for token in range_start
    }


def _copy_without_arcs(gaps: array, start: int, stop: int) -> array:
    """Return a copy of a state with the arcs in ``[start, stop)`` removed."""
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, stop)
    new_endpoints = [start] * (lo % 2 == 0) + [stop] * (hi % 2 == 0)
    return gaps[:lo] + array(gaps.typecode, new_endpoints) + gaps[hi:]


def compile_merges(
    merges: Sequence[Merge], vocab: Mapping[bytes, int]
) -> TokenAutomaton:
    """Build the DFA by applying merges in order. ``vocab`` must hold every byte and merged token."""
    range_start, pending_stop = _assign_token_ranges(merges)
    start_state = array("H" if len(range_start) < 1 << 16 else "I")
    states = {token: start_state for token in range_start if len(token) == 1}
    for left, right in merges:
        both_reachable = left in states and right in states
        if both_reachable and bisect_right(states[left], range_start[right]) % 2 == 0:
            states[left + right] = states[right]
            states[left] = _copy_without_arcs(
                states[left], range_start[right], pending_stop[right]
            )
        pending_stop[left] = range_start[left + right]

    longest: dict[bytes, int] = {}
    for token in states:
        longest_match = _NONE
        for prefix in (token[:stop] for stop in range(1, len(token) + 1)):
            longest_match = longest.setdefault(
                prefix, vocab[prefix] if prefix in states else longest_match
            )

    gaps = start_state[:]
    state_bounds = array("i", [0, 0])
    state_index = {id(start_state): 0}
    tables = [array("i", [_NONE]) * (max(vocab.values()) + 1) for _ in range(4)]
    for token, state in states.items():
        if id(state) not in state_index:
            state_index[id(state)] = len(state_index)
            gaps += state
            state_bounds.append(len(gaps))
        row = (
            state_index[id(state)],
            range_start[token],
            len(token),
            longest.get(token[:-1], _NONE),
        )
        for table, value in zip(tables, row):
            table[vocab[token]] = value
    return TokenAutomaton(gaps, state_bounds, *tables, longest)
