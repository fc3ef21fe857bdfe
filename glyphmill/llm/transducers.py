"""The two deterministic finite-state transducers that a word-level BPE tokenizer compiles to.

``Splitter`` reads character classes and marks the start of each piece (pre-token). It has few
states, so any chunk of text can be represented as a map from entry states to exit states. A prefix
scan over those maps computes the state at every character without a sequential pass.

``MergeCounter`` reads the bytes of a piece, and each transition emits the number of tokens that it
completes.
"""

from collections.abc import Sequence
from enum import IntEnum
from itertools import accumulate, pairwise

import numpy as np

# A piece is a contraction, a run of letters, one digit, or a run of other non-whitespace characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

Char = IntEnum("Char", "BLANK DIGIT SYMBOL QUOTE LETTER STMD RV E L", start=0)
State = IntEnum("State", "BETWEEN LETTERS SYMBOLS QUOTE QUOTE_RV QUOTE_L", start=0)

# Classes of the characters that occur in contractions.
CONTRACTION_CHARS = {
    "'": Char.QUOTE,
    "stmd": Char.STMD,
    "rv": Char.RV,
    "e": Char.E,
    "l": Char.L,
}

# Splitter output flags: a piece starts at the current character, or at the previous one.
BEGINS_HERE, BEGAN_BEFORE = 1, 2

# End-of-piece sentinel. This byte never occurs in valid UTF-8.
PIECE_END = b"\xff"

# MergeCounter clears its caches once it has compiled this many transitions.
MAX_TRANSITIONS = 400_000


def _split_step(state: State, char_class: Char) -> tuple[State, int]:
    """Return the splitter's next state and output flags."""
    match state, char_class:
        case (
            (State.QUOTE, Char.STMD)
            | (State.QUOTE_RV, Char.E)
            | (State.QUOTE_L, Char.L)
        ):
            return State.BETWEEN, 0
        case State.QUOTE, Char.RV:
            return State.QUOTE_RV, 0
        case State.QUOTE, Char.L:
            return State.QUOTE_L, 0
        case State.QUOTE_RV | State.QUOTE_L, _:
            next_state, flags = _split_step(State.LETTERS, char_class)
            return next_state, flags | BEGAN_BEFORE
        case State.QUOTE | State.SYMBOLS, Char.QUOTE | Char.SYMBOL:
            return State.SYMBOLS, 0
        case _, Char.BLANK:
            return State.BETWEEN, 0
        case _, Char.DIGIT:
            return State.BETWEEN, BEGINS_HERE
        case _, Char.SYMBOL:
            return State.SYMBOLS, BEGINS_HERE
        case _, Char.QUOTE:
            return State.QUOTE, BEGINS_HERE
    return State.LETTERS, 0 if state == State.LETTERS else BEGINS_HERE


class Splitter:
    """Apply ``SPLIT_PATTERN`` using lookup tables of all reachable state maps and their compositions."""

    def __init__(self) -> None:
        transitions = np.array(
            [
                [_split_step(state, char_class) for state in State]
                for char_class in Char
            ],
            np.uint8,
        )
        char_maps = [tuple(targets) for targets in transitions[:, :, 0].tolist()]
        maps = [tuple(range(len(State)))]
        for state_map in maps:
            maps += sorted(
                {_compose(state_map, char_map) for char_map in char_maps}.difference(
                    maps
                )
            )

        self.emitted = transitions[:, :, 1].copy()
        self.map_of_char = np.array(
            [maps.index(char_map) for char_map in char_maps], np.uint16
        )
        self.applied = np.array(maps, np.uint16)
        self.composed = np.array(
            [[maps.index(_compose(a, b)) for b in maps] for a in maps], np.uint16
        )

    def piece_starts(self, char_classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of piece starts. ``char_classes`` must end with ``Char.BLANK``."""
        flags = _look_up(
            self.emitted,
            char_classes,
            self._entry_states(self.map_of_char.take(char_classes)),
        )
        is_start = flags & BEGINS_HERE > 0
        is_start[:-1] |= flags[1:] & BEGAN_BEFORE > 0
        return is_start

    def _entry_states(self, maps: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state with a work-efficient prefix scan.

        Compose adjacent chunks in pairs, recurse on the pairs, then fill in the odd positions.
        """
        states = np.full(len(maps), State.BETWEEN, np.uint16)
        if len(maps) > 1:
            left = maps[::2]
            right = np.pad(maps[1::2], (0, len(maps) % 2))
            states[::2] = self._entry_states(_look_up(self.composed, left, right))
            states[1::2] = _look_up(self.applied, left, states[::2])[: len(maps) // 2]
        return states


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)


class MergeCounter:
    """Count BPE tokens using a transducer with lazily compiled transitions.

    A state represents the pending bytes whose tokenization could still change with more input. The
    token containing the latest byte can start wherever the remaining bytes are a prefix of some
    token, and the bytes before that position are merged independently. Token boundaries common to
    all such positions are final, so the transition emits them and drops their bytes. The full
    automaton is far too large to build, but a corpus visits only a small fraction of its states.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self.beginnings = {
            token[:n] for token in tokens for n in range(2, len(token) + 1)
        }
        self.transitions = {}
        self.pending = []
        self.states = {}
        self.known_ends = {}
        self._forget()

    def count(self, piece: bytes) -> int:
        """Return the number of tokens in one piece."""
        transitions, state, total = self.transitions, 0, 0
        for byte in piece + PIECE_END:
            state, n_tokens = transitions.get(state + byte) or self._compile(
                state, byte
            )
            total += n_tokens
        return total

    def _forget(self) -> None:
        for cache in (self.transitions, self.pending, self.states, self.known_ends):
            cache.clear()
        self._state_of(b"")

    def _state_of(self, pending: bytes) -> int:
        """Get or create a state id. Ids are multiples of 256, so ``state + byte`` keys a transition."""
        if pending not in self.states:
            self.states[pending] = 256 * len(self.pending)
            self.pending.append(pending)
        return self.states[pending]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        pending = self.pending[state // 256]
        if len(self.transitions) >= MAX_TRANSITIONS:
            self._forget()
        buffer = pending + bytes([byte])
        if buffer.endswith(PIECE_END):
            final_ends = self._token_ends(buffer)
        else:
            final_ends = self._remembered_ends(pending)
            for start in range(len(pending)):
                if final_ends and buffer[start:] in self.beginnings:
                    final_ends &= self._remembered_ends(buffer[:start])
        transition = (
            self._state_of(buffer[final_ends.bit_length() :]),
            final_ends.bit_count(),
        )
        self.transitions[self._state_of(pending) + byte] = transition
        return transition

    def _remembered_ends(self, data: bytes) -> int:
        if data not in self.known_ends:
            self.known_ends[data] = self._token_ends(data)
        return self.known_ends[data]

    def _token_ends(self, data: bytes) -> int:
        """Apply BPE merges to ``data`` in isolation and return a bitmask of each token's last byte."""
        parts = [data[i : i + 1] for i in range(len(data))]
        if data.endswith(PIECE_END):
            parts[-2:] = [data[-2:]]
        get_rank = self.ranks.get
        no_merge_rank = len(self.ranks)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), no_merge_rank)
        return sum(1 << end - 1 for end in accumulate(map(len, parts)))
