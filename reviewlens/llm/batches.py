"""Helpers for processing Arrow batches in chunks that fit in a Python worker's memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_PER_BATCH = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each chunk holds about ``target_bytes`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(lengths, dtype=np.int64) // target_bytes
        for start, row_count in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            yield batch.slice(start, row_count)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with pseudorandom output."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def random_draw(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return the value at index ``step`` of each seed's SplitMix64 sequence."""
    return splitmix64_finalize(
        seeds.view(np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    )
