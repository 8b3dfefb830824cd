"""Streaming token decoder based on an incremental UTF-8 state machine."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

INVALID_UTF8_BYTE = b"\xff"

# Maps each UTF-8 lead byte to its number of continuation bytes and the valid range of the next byte.
UTF8_LEAD_BYTES = {
    **{lead: (1, 0x80, 0xBF) for lead in range(0xC2, 0xE0)},
    **{lead: (2, 0x80, 0xBF) for lead in range(0xE1, 0xF0)},
    **{lead: (3, 0x80, 0xBF) for lead in range(0xF1, 0xF4)},
    0xE0: (2, 0xA0, 0xBF),
    0xED: (2, 0x80, 0x9F),
    0xF0: (3, 0x90, 0xBF),
    0xF4: (3, 0x80, 0x8F),
}


def build_decode_table(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Build a lookup table of token bytes indexed by id, with a trailing sentinel for out-of-range ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [
            tokens_by_rank.get(rank, INVALID_UTF8_BYTE)
            for rank in range(max(tokens_by_rank) + 2)
        ],
        pa.binary(),
    )


class StreamingDecoder:
    """Incremental token decoder. A character that spans several tokens is buffered until it is complete.

    Invalid UTF-8 bytes and unknown ids become U+FFFD.
    """

    def __init__(self, decode_table: pa.BinaryArray):
        self._spellings = decode_table
        self._unfinished = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        clamped_ids = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._spellings) - 1
        )
        token_bytes = self._spellings.take(clamped_ids)
        data = (
            self._unfinished
            + token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()
        )
        complete_length = len(data) - _count_incomplete_bytes(data)
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        pending_bytes, self._unfinished = self._unfinished, b""
        return pending_bytes.decode(errors="replace")


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes of an incomplete character. UTF-8 is self-synchronising, so the last three suffice."""
    buffered = remaining = low = high = 0
    for byte in data[-3:]:
        if remaining and low <= byte <= high:
            buffered = buffered + 1
            remaining = remaining - 1
            low = 0x80
            high = 0xBF
        else:
            buffered, (remaining, low, high) = 1, UTF8_LEAD_BYTES.get(byte, (0, 0, 0))
    return buffered if remaining else 0
