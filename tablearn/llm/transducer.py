"""A byte-pair encoding (BPE) tokenizer as a deterministic transducer that emits token counts.

A state is the pending text since the last token boundary that no further input can change. A
transition consumes one character and emits the number of tokens it finalizes. The transducer is
finite but has many millions of transitions, so each is compiled lazily on first use.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

# Symbol 0 is end-of-text padding. Symbols 1 to 4 represent unmergeable characters, grouped by the
# number of tokens they produce. Each mergeable character has its own symbol.
END = 0
_N_LONE_SYMBOLS = 5
# Above this many slots (six bytes each), the transition cache is cleared and rebuilt on demand.
MAX_SLOTS = 16_000_000
SPACE_MARK = "▁"
_UNKNOWN = -1


class Transducer:
    """Counts the tokens produced by greedy merging, lowest ``ranks`` first and leftmost on ties.

    A character without a rank falls back to one token per UTF-8 byte. A state's id is the offset
    of its first slot in the transition table. That slot handles a *break*: a character that never
    follows the previous one within a token. One slot follows for each character that does.
    """

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = dict(ranks)
        self._best_extension: dict[str, float] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: -item[1]):
            self._best_extension.update((token[:n], rank) for n in range(1, len(token)))

        pairs = sorted({pair for token in ranks for pair in pairwise(token)})
        self._letters = [""] * _N_LONE_SYMBOLS + sorted(
            {char for pair in pairs for char in pair}
        )
        self._symbol_of = self._symbol_table()
        self._followers: dict[str, list[str]] = {char: [""] for char in self._letters}
        self._columns = np.zeros((len(self._letters),) * 2, dtype=np.uint16)
        for first, second in pairs:
            pair_idx = self._symbol_of[ord(first)], self._symbol_of[ord(second)]
            self._columns[pair_idx] = len(self._followers[first])
            self._followers[first].append(second)
        self._forget()

    def symbols(self, text: str) -> np.ndarray:
        """Encode the text as symbols in the transducer's alphabet."""
        return self._symbol_of.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))

    def run(
        self, states: np.ndarray | None, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over each row of symbols and return the end states and token counts.

        Each row begins with the last symbol its state consumed. If ``states`` is None, that symbol
        is assumed to be the only input so far.
        """
        steps = np.ascontiguousarray(symbols.T)
        states = self._fresh.take(steps[0]) if states is None else states
        emitted = np.zeros(len(symbols), dtype=np.int64)
        for prev_symbol, symbol in pairwise(steps):
            columns = self._columns.take(
                prev_symbol * np.intp(len(self._letters)) + symbol
            )
            slots = states + columns
            targets = self._targets.take(slots)
            if targets.min(initial=0) == _UNKNOWN:
                is_uncompiled = targets == _UNKNOWN
                for state, column in set(
                    zip(states[is_uncompiled].tolist(), columns[is_uncompiled].tolist())
                ):
                    self._compile(state, column)
                targets = self._targets.take(slots)
            emitted += self._counts.take(slots)
            states = np.where(columns == 0, self._fresh.take(symbol), targets)
        return states, emitted

    def has_break(self, symbols: np.ndarray) -> np.ndarray:
        """Flag rows that contain a break, which makes their end state independent of prior input."""
        return (self._columns[symbols[:, :-1], symbols[:, 1:]] == 0).any(axis=1)

    def state_holding(self, symbols: np.ndarray) -> int:
        """Return the state in which exactly these symbols are pending."""
        return self._state(
            "".join(self._letters[symbol] for symbol in symbols.tolist())
        )

    def n_undecided(self, state: int) -> int:
        """Return the number of pending symbols in the state."""
        return len(self._texts[state])

    def limit_memory(self) -> None:
        """Clear the transition cache if it exceeds ``MAX_SLOTS``, invalidating existing state ids."""
        if self._n_slots > MAX_SLOTS:
            self._forget()

    def _symbol_table(self) -> np.ndarray:
        # The first code points that take two, three and four bytes in UTF-8.
        table = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], np.arange(0x110000), side="right"
        )
        table[[ord(token) for token in self._ranks if len(token) == 1]] = 1
        mergeable_code_points = [ord(char) for char in self._letters[_N_LONE_SYMBOLS:]]
        table[mergeable_code_points] = np.arange(_N_LONE_SYMBOLS, len(self._letters))
        table[ord(" ")] = table[ord(SPACE_MARK)]
        return table.astype(np.uint16)

    def _forget(self) -> None:
        self._states: dict[str, int] = {}
        self._texts: dict[int, str] = {}
        self._n_slots = _N_LONE_SYMBOLS
        self._targets = np.zeros(_N_LONE_SYMBOLS, dtype=np.int32)
        self._counts = np.arange(_N_LONE_SYMBOLS, dtype=np.uint16)
        mergeable_states = map(self._state, self._letters[_N_LONE_SYMBOLS:])
        self._fresh = np.array(
            [*range(_N_LONE_SYMBOLS), *mergeable_states], dtype=np.int32
        )

    def _state(self, text: str) -> int:
        if text not in self._states:
            self._states[text], self._texts[self._n_slots] = self._n_slots, text
            self._n_slots += len(self._followers[text[-1]])
            if self._n_slots > len(self._targets):
                pad_width = (0, self._n_slots * 5 // 4 - len(self._targets))
                self._targets = np.pad(
                    self._targets, pad_width, constant_values=_UNKNOWN
                )
                self._counts = np.pad(self._counts, pad_width)
        return self._states[text]

    def _compile(self, state: int, column: int) -> None:
        text = self._texts[state]
        count, pending = self._settle(
            text + self._followers[text[-1]][column], column > 0
        )
        target = self._state(pending) if column else END
        self._targets[state + column], self._counts[state + column] = target, count

    def _settle(self, text: str, can_extend: bool) -> tuple[int, str]:
        """Return the number of leading tokens no further input can change, and the pending suffix.

        Merges are replayed in rank order. If the last token could merge to its right first, it is
        moved to the pending suffix, whose first token must then be at least that long.
        """
        get_rank, no_merge = self._ranks.get, math.inf
        tokens, pending, min_length = list(text), "", 1
        while tokens:
            ranks = [
                get_rank(left + right, no_merge) for left, right in pairwise(tokens)
            ]
            inner_rank = min(ranks, default=no_merge)
            boundary_rank = no_merge
            last_token = tokens[-1]
            if can_extend:
                boundary_rank = self._best_extension.get(last_token + pending, no_merge)
                for n in range(min_length, len(pending) + 1):
                    boundary_rank = min(
                        boundary_rank, get_rank(last_token + pending[:n], no_merge)
                    )
            if boundary_rank < inner_rank:
                pending = tokens.pop() + pending
                min_length = len(last_token)
            elif inner_rank < no_merge:
                i = ranks.index(inner_rank)
                tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            else:
                break
        if can_extend and not pending:
            pending = tokens.pop()
        return len(tokens), pending
