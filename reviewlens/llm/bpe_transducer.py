"""Byte-pair merges implemented as a finite-state transducer from bytes to tokens.

A token sequence is the byte-pair encoding of its bytes if and only if no merge would cross the boundary between
any two adjacent tokens (Berglund and van der Merwe, 2023). This yields a nondeterministic transducer that
hypothesises token boundaries and validates each token against the previous one. It is determinised lazily,
only along the paths that the input takes.
"""

import base64
import marshal
import math
from collections.abc import Mapping
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from reviewlens.errors import InvalidInputError

END_OF_PIECE = 256
ALPHABET_SIZE = 257
START_STATE = 0
MAX_STATES = 250_000
ARC_SLOTS = 2_097_143
MIN_VECTORIZED_PIECES = 16

Tokens = tuple[int, ...]
# A hypothesis is (pending tokens, byte prefix of the current token). A state consists of all active hypotheses.
Hypotheses = tuple[tuple[Tokens, bytes], ...]


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a rank file, in which each line holds a Base64-encoded token and its rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, content.splitlines()))
    }


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token's id to the pair of token ids that it is merged from."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidInputError("a byte-level vocabulary must hold all 256 bytes")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if min_rank > rank:
                raise InvalidInputError(
                    f"no merge of earlier tokens leads to the token {token!r}"
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class MergeTransducer:
    """Single-pass encoder that follows one arc per byte and emits a token once all hypotheses agree on it.

    The lookahead depends only on the vocabulary, so encoding takes linear time even for arbitrarily long words.
    Arcs are cached in a fixed-size table, and the state cache is reset when it exceeds ``max_states``. Evicted
    arcs and states are recomputed on demand, which bounds memory without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = MAX_STATES):
        self._parts = compile_merges(ranks)
        self._merged = {pair: token for token, pair in self._parts.items()}
        self._ranks = {token: rank for token, rank in ranks.items() if token}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_states = max_states
        self._arcs = None

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each string or byte string as token ids. Pieces are processed in lockstep, one byte per step."""
        if self._arcs is None or len(self._outputs) > self._max_states:
            self._forget_states()
            self._outputs, self._output_table = _IdMapper(()), pa.array(
                [], pa.list_(pa.int32())
            )

        symbols, offsets = _pieces_to_symbols(pieces)
        outputs = np.zeros(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.full(len(pieces), START_STATE)
        while len(positions) >= MIN_VECTORIZED_PIECES:
            states, outputs[positions] = self._follow_all(
                self._make_room(states) * ALPHABET_SIZE + symbols[positions]
            )
            is_active = symbols[positions] != END_OF_PIECE
            positions = positions[is_active] + 1
            states = states[is_active]
        for start, state in zip(positions, states):
            for position in range(
                start, offsets[np.searchsorted(offsets, start, "right")]
            ):
                state, outputs[position] = self._follow(
                    self._make_room([state])[0] * ALPHABET_SIZE + int(symbols[position])
                )

        new_outputs = pa.array(
            self._outputs.items_in_order[len(self._output_table) :],
            self._output_table.type,
        )
        self._output_table = pa.concat_arrays([self._output_table, new_outputs])
        return concatenate_runs(self._output_table.take(outputs), offsets)

    def _follow_all(self, arcs: np.ndarray) -> np.ndarray:
        """Return the target state and output of each arc, identified as ``state * ALPHABET_SIZE + symbol``."""
        entries = self._arcs[arcs % ARC_SLOTS]
        if (is_cache_miss := entries[:, 0] != arcs).any():
            missing_arcs, inverse_indices = np.unique(
                arcs[is_cache_miss], return_inverse=True
            )
            entries[is_cache_miss, 1:] = np.array(
                [self._follow(arc) for arc in missing_arcs.tolist()]
            )[inverse_indices]
        return entries[:, 1:].T

    def _follow(self, arc: int) -> tuple[int, int]:
        cached_arc, target, output = self._arcs[arc % ARC_SLOTS].tolist()
        if cached_arc != arc:
            state, symbol = divmod(arc, ALPHABET_SIZE)
            emitted, hypotheses = self._determinise(
                marshal.loads(self._states.items_in_order[state]), symbol
            )
            target = self._states[_serialize_state(hypotheses)]
            output = self._outputs[emitted]
            self._arcs[arc % ARC_SLOTS] = arc, target, output
        return target, output

    def _determinise(
        self, hypotheses: Hypotheses, symbol: int
    ) -> tuple[Tokens, Hypotheses]:
        """Compute the transition on ``symbol`` and return the emitted tokens and the next state's hypotheses."""
        if symbol == END_OF_PIECE:
            return self._finish(hypotheses), ()
        byte = bytes((symbol,))
        active = [
            (pending, prefix + byte)
            for pending, prefix in hypotheses
            if prefix + byte in self._prefixes
        ]
        active.append((self._finish(hypotheses), byte))
        emitted = commonprefix([pending for pending, _ in active])
        return emitted, tuple(
            (pending[len(emitted) :], prefix) for pending, prefix in active
        )

    def _finish(self, hypotheses: Hypotheses) -> Tokens:
        """Return the tokens of the only hypothesis that is valid if a token ends at the current position."""
        candidates = (
            (pending, self._ranks[prefix])
            for pending, prefix in hypotheses
            if prefix in self._ranks
        )
        return next(
            (
                (*pending, last)
                for pending, last in candidates
                if not pending or self._stay_apart(pending[-1], last)
            ),
            (),
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing boundary merges in reverse order."""
        left_rank_limit = right_rank_limit = math.inf
        while True:
            merge_rank = self._merged.get((left, right))
            if (
                merge_rank is not None
                and merge_rank < left_rank_limit
                and merge_rank <= right_rank_limit
            ):
                return False
            if left in self._parts and (right not in self._parts or left > right):
                left_rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                right_rank_limit = right
                right = self._parts[right][0]
            else:
                return True

    def _make_room(
        self, active_states: np.ndarray | list[int]
    ) -> np.ndarray | list[int]:
        """Evict inactive states if the cache exceeds its limit, and return the current ids of the active states."""
        if len(self._states) <= self._max_states:
            return active_states
        serialized_states = [
            self._states.items_in_order[state] for state in active_states
        ]
        self._forget_states()
        return np.array([self._states[serialized] for serialized in serialized_states])

    def _forget_states(self) -> None:
        self._states, self._arcs = _IdMapper(_serialize_state(())), np.full(
            (ARC_SLOTS, 3), -1, np.int32
        )


def concatenate_runs(lists: pa.ListArray, boundaries: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``boundaries``."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


class _IdMapper(dict):
    """Dictionary that assigns each item a sequential id, starting at 0, on first lookup."""

    def __init__(self, first_item):
        super().__init__({first_item: 0})
        self.items_in_order = [first_item]

    def __missing__(self, item) -> int:
        self.items_in_order.append(item)
        return self.setdefault(item, len(self))


def _serialize_state(hypotheses: Hypotheses) -> bytes:
    """Serialize a state to a quarter of its size as tuples. Marshal version 2 gives equal bytes for equal values."""
    return marshal.dumps(hypotheses, 2)


def _pieces_to_symbols(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all pieces, each terminated by ``END_OF_PIECE``, and the piece offsets."""
    _, offsets, data = pieces.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        pieces.offset : pieces.offset + len(pieces) + 1
    ]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].astype(np.int16)
    offsets = offsets - offsets[0]
    return np.insert(data, offsets[1:], END_OF_PIECE), offsets + np.arange(len(offsets))
