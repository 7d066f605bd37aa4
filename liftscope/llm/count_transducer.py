"""Compile a SentencePiece BPE model into a deterministic transducer from characters to token counts.

A sequence of pieces is the BPE encoding of its text if and only if no adjacent pieces would have merged across
their boundary (Berglund, Martens and van der Merwe 2024). A nondeterministic automaton can therefore try
candidate pieces one at a time, and only one valid sequence ends at any position. Weighted subset construction
(Mohri 1997) determinizes it: a state lists the active hypotheses, and a transition emits the number of
tokens that all of them have completed.

The full transducer has a transition for each of thousands of characters in every state, but a corpus
uses few of them, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from liftscope.llm.pieces import (
    SPACE_MARKER,
    require_identity_normalization,
    resolve_tokenizer_path,
)
from liftscope.runtime import register_pickle_by_value
from liftscope.settings import require

register_pickle_by_value(__name__)

# Symbol 0 is a no-op. Symbols 1 to 4 represent out-of-vocabulary characters by their UTF-8 byte length.
NOTHING = 0
FIRST_LETTER = 5

# To bound memory, the cache is reset between text batches once it exceeds this many transitions.
MAX_TRANSITIONS = 1_500_000

# Low bits of a packed transition that hold the emitted token count. The high bits hold the target state.
COUNT_BITS = 8

# The intermediate pieces at one end of a piece during BPE merging, each with the rank of the merge that consumes it.
Edge = list[tuple[str, float]]


@dataclass(frozen=True)
class MergeRules:
    """Lookup tables that determine whether one piece may follow another.

    ``pieces`` lists the pieces that can appear in an encoding, sorted so that those sharing a prefix are adjacent.
    Sets of pieces are bitmasks relative to a start index. ``clashes`` maps a right-edge piece plus the next
    character to the merges that cross the boundary. Each entry holds the rank that the edge piece must
    survive past for the merge to apply, and the set of following pieces that the merge invalidates.
    """

    letters: str
    pieces: list[str]
    right_edges: dict[str, Edge]
    clashes: dict[str, list[tuple[float, int]]]


def load_merge_rules(path: str | None = None) -> MergeRules:
    """Compile a local ``.model`` file, read from ``TOKENIZER_DIR`` by default. Executors do not need the file.

    The model must use BPE with byte fallback, add a leading space and apply no normalization.
    """
    processor = SentencePieceProcessor(
        model_proto=resolve_tokenizer_path(path).read_bytes()
    )
    special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
    regular_ids = (
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    )
    ranks = {
        processor.id_to_piece(piece_id): -processor.get_score(piece_id)
        for piece_id in regular_ids
    }
    alphabet = "".join(piece for piece in ranks if len(piece) == 1)
    require_identity_normalization(processor)
    require(
        sum(map(processor.is_byte, range(len(processor)))) == 256,
        "The model needs byte fallback.",
    )
    require(
        all(rank.is_integer() for rank in ranks.values()),
        "Only BPE models can be compiled.",
    )
    require(
        set("".join(ranks)) <= set(alphabet),
        "Every character of a piece must be a piece itself.",
    )

    ranks |= dict.fromkeys(alphabet, -math.inf)
    edges = {
        piece: piece_edges
        for piece in sorted(ranks)
        if (piece_edges := _trace_merge_edges(piece, ranks))
    }
    left_edges, right_edges = (
        {piece: edge_pair[side] for piece, edge_pair in edges.items()}
        for side in (0, 1)
    )
    return MergeRules(
        alphabet, list(edges), right_edges, _find_merge_conflicts(left_edges, ranks)
    )


def _trace_merge_edges(
    piece: str, ranks: Mapping[str, float]
) -> tuple[Edge, Edge] | None:
    """Run BPE on a piece's characters and return its left and right edges, or ``None`` if the piece is unreachable."""
    parts = list(piece)
    left = []
    right = []
    prev_rank = -math.inf
    while len(parts) > 1:
        rank, pos = min(
            (ranks.get(a + b, math.inf), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            return None
        require(
            rank >= prev_rank,
            "A piece must not rank before the pieces that it is merged from.",
        )
        if pos == 0:
            left.append((parts[0], rank))
        if pos == len(parts) - 2:
            right.append((parts[-1], rank))
        parts[pos : pos + 2], prev_rank = [parts[pos] + parts[pos + 1]], rank
    return [*left, (piece, math.inf)], [*right, (piece, math.inf)]


def _find_merge_conflicts(
    left_edges: Mapping[str, Edge], ranks: Mapping[str, float]
) -> dict[str, list[tuple[float, int]]]:
    """Find cross-boundary merges where both edge pieces exist and neither is consumed first. Ties merge leftmost first."""
    first_index_by_char, pieces_by_left_edge = {}, {}
    for index, (piece, edge) in enumerate(left_edges.items()):
        for part, merge_rank in edge:
            pieces_by_left_edge.setdefault(part, []).append(
                (merge_rank, index - first_index_by_char.setdefault(piece[0], index))
            )
    merges_by_right = {}
    for piece, rank in ranks.items():
        for left, right in (
            (piece[:split], piece[split:]) for split in range(1, len(piece))
        ):
            if left in left_edges and right in left_edges:
                merges_by_right.setdefault(right, []).append(
                    (max(rank, ranks[left]), max(rank, ranks[right]), left)
                )
    conflicts = {}
    for right, merges in merges_by_right.items():
        candidates = sorted(pieces_by_left_edge[right])
        invalid_mask = 0
        for right_threshold, left_threshold, left in sorted(merges, reverse=True):
            while candidates and candidates[-1][0] >= right_threshold:
                invalid_mask |= 1 << candidates.pop()[1]
            conflicts.setdefault(left + right[0], []).append(
                (left_threshold, invalid_mask)
            )
    return conflicts


class CountTransducer:
    """Vectorized token-counting transducer that compiles and caches transitions on first use.

    A hypothesis is a prefix and the set of candidate pieces that may complete it. A state holds the
    final piece and the pending token count if the text were to end here, followed by the id of
    each active hypothesis and the number of pending tokens preceding it.
    """

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.n_symbols = FIRST_LETTER + len(rules.letters)
        code_points_per_width = np.diff([0, 0x80, 0x800, 0x10000, sys.maxunicode + 1])
        self.symbols = np.arange(1, FIRST_LETTER, dtype=np.int32).repeat(
            code_points_per_width
        )
        self.symbols[list(map(ord, rules.letters))] = range(
            FIRST_LETTER, self.n_symbols
        )
        self.symbols[ord(" ")] = self.symbols[ord(SPACE_MARKER)]
        self._forget()

    def start(self) -> int:
        """Return the state after the model's leading space. May reset the cache, invalidating earlier state ids."""
        if len(self._keys) > MAX_TRANSITIONS:
            self._forget()
        return (
            self._compile(self._number(("", 0)), int(self.symbols[ord(" ")]))
            >> COUNT_BITS
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its symbol and return the next states and emitted token counts."""
        keys = states * self.n_symbols + symbols
        indices = self._keys.get_indexer(keys)
        packed = self._transitions.take(indices)
        if len(misses := np.flatnonzero(indices < 0)):
            packed[misses] = self._off_table(keys[misses].tolist())
        return packed >> COUNT_BITS, packed & ((1 << COUNT_BITS) - 1)

    def owed(self, states: np.ndarray) -> np.ndarray:
        """Return the number of pending tokens that each state emits at end of input."""
        return np.array([self._states[state][1] for state in states.tolist()], np.int64)

    def _forget(self) -> None:
        self._states, self._state_numbers = [], {}
        self._guesses, self._guess_numbers = [], {}
        self._keys, self._transitions = pd.Index([-1]), np.zeros(1, np.int64)
        self._recent, self._misses = {}, 0

    def _off_table(self, keys: list[int]) -> list[int]:
        """Resolve lookup misses, buffering new transitions in a dict until enough misses amortize a table rebuild."""
        recent = self._recent
        for key in set(keys).difference(recent):
            recent[key] = self._compile(*divmod(key, self.n_symbols))
        self._misses += len(keys)
        if self._misses > len(self._keys) // 4:
            self._keys = pd.Index(np.append(self._keys, np.fromiter(recent, np.int64)))
            self._transitions = np.append(
                self._transitions, np.fromiter(recent.values(), np.int64)
            )
            self._recent, self._misses = {}, 0
        return [recent[key] for key in keys]

    def _compile(self, state: int, symbol: int) -> int:
        if symbol == NOTHING:
            return state << COUNT_BITS
        last_piece, pending, *entries = self._states[state]
        if symbol < FIRST_LETTER:
            return self._number(("", 0)) << COUNT_BITS | pending + symbol
        pieces = self.rules.pieces
        char = self.rules.letters[symbol - FIRST_LETTER]
        hypotheses = [
            *(self._guesses[hyp_id] for hyp_id in entries[::2]),
            ("", *self._followers(last_piece, char)),
        ]
        active = []
        for (prefix, start, mask), count in zip(hypotheses, [*entries[1::2], pending]):
            prefix += char
            low = bisect_left(pieces, prefix, start, start + mask.bit_length())
            high = bisect_left(
                pieces, prefix + chr(sys.maxunicode), low, start + mask.bit_length()
            )
            mask = mask >> low - start & (1 << high - low) - 1
            if mask & 1 and pieces[low] == prefix:
                last_piece = pieces[low]
                pending = count + 1
                mask = mask - 1
            if mask:
                active.append(
                    (
                        _get_or_assign_id(
                            (prefix, low, mask), self._guesses, self._guess_numbers
                        ),
                        count,
                    )
                )
        emitted = min([pending, *(count for _, count in active)])
        target = (
            last_piece,
            pending - emitted,
            *(entry for hyp_id, count in active for entry in (hyp_id, count - emitted)),
        )
        return self._number(target) << COUNT_BITS | emitted

    def _followers(self, piece: str, char: str) -> tuple[int, int]:
        """Return the start index of the pieces beginning with ``char``, and a bitmask of those that may follow ``piece``."""
        start, stop = (
            bisect_left(self.rules.pieces, bound)
            for bound in (char, char + chr(sys.maxunicode))
        )
        mask = (1 << stop - start) - 1
        for part, merge_rank in self.rules.right_edges.get(piece, ()):
            for rank, invalid_mask in self.rules.clashes.get(part + char, ()):
                if rank < merge_rank:
                    mask &= ~invalid_mask
        return start, mask

    def _number(self, state: tuple) -> int:
        return _get_or_assign_id(state, self._states, self._state_numbers)


def _get_or_assign_id(
    item: tuple, items: list[tuple], item_ids: dict[tuple, int]
) -> int:
    item_id = item_ids.setdefault(item, len(items))
    if item_id == len(items):
        items.append(item)
    return item_id
