"""Content-defined chunking with a gear rolling hash (Xia et al., 2014), with boundaries at local minima.

Whether a position is a local minimum depends only on the few dozen surrounding bytes, never on earlier boundaries.
A passage is therefore split the same way at any offset, and an insertion changes only the adjacent chunks.
"""

import numpy as np

from reviewlens.llm.batches import random_draw

HASH_BITS = 16
MAX_RADII_PER_CHUNK = 6
GEAR_TABLE = random_draw(np.arange(256), 0).astype(np.uint16)

# Penalties added to a position's hash, so boundaries fall between words where possible and never split a character.
INSIDE_WORD = 1 << HASH_BITS
NEVER = 2 << HASH_BITS
COST_AFTER_BYTE = np.array(
    [0 if bytes([byte]).isspace() else INSIDE_WORD for byte in range(256)], np.uint32
)
COST_BEFORE_BYTE = np.array(
    [NEVER if 0x80 <= byte < 0xC0 else 0 for byte in range(256)], np.uint32
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte. Each hash covers the last ``HASH_BITS`` bytes."""
    hashes, span = GEAR_TABLE[data], 1
    while span < HASH_BITS:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def find_chunk_boundaries(text: bytes, radius: int) -> list[int]:
    """Return the offsets, from 0 to ``len(text)``, that split UTF-8 text into chunks averaging ``2 * radius`` bytes.

    A position is a boundary if it costs less than the ``radius`` positions before it and no more than those after.
    Text that repeats with a shorter period has no such position. The fallback is the lowest-cost position within the
    normal chunk size range from the previous boundary, which yields identical chunks.
    """
    if not text:
        return [0]
    data = np.frombuffer(text, np.uint8)
    padded_costs = np.full(len(data) - 1 + 2 * radius, NEVER, np.uint32)
    padded_costs[radius:-radius] = (
        gear_hashes(data)[:-1] + COST_AFTER_BYTE[data[:-1]] + COST_BEFORE_BYTE[data[1:]]
    )
    minima = _sliding_minimum(padded_costs, radius)
    costs = padded_costs[radius:-radius]
    cut_points = (
        np.flatnonzero(
            (costs < minima[: len(costs)])
            & (costs <= minima[radius + 1 :])
            & (costs < NEVER)
        )
        + 1
    )
    boundaries = [0, *cut_points.tolist(), len(text)]
    for chunk_index in np.flatnonzero(
        np.diff(boundaries) > MAX_RADII_PER_CHUNK * radius
    ):
        offset, end = boundaries[chunk_index : chunk_index + 2]
        while end - offset > MAX_RADII_PER_CHUNK * radius:
            offset += (
                radius + 1 + int(costs[offset + radius : offset + 5 * radius].argmin())
            )
            boundaries.append(offset)
    return sorted(boundaries)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
