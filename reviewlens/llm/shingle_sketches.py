"""Shingle sets and their sketches: SuperMinHash LSH bands to generate candidate pairs, bitmaps to prune them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import xxhash

from reviewlens.llm.batches import random_draw, splitmix64_finalize

EMPTY_SLOT = np.iinfo(np.uint64).max
BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH banding settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``
    percent. The number of bands is chosen to keep the false negative rate at the threshold below
    ``miss_rate``. Increasing ``rows_per_band`` reduces false positives at the cost of a longer signature.
    """

    shingle_words: int = 5
    percent: int = 80
    rows_per_band: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.rows_per_band) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def is_met(self, intersection, union):
        return 100 * intersection >= self.percent * union


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles, lowercasing ASCII letters only.

    A text with fewer than ``width`` words produces a single shingle, or none if it is blank.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the text's ``shingles`` as sorted, distinct 64-bit hashes."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        hashes = splitmix64_finalize(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def superminhash(hash_sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each set of hashes (Ertl, "SuperMinHash", 2017).

    Each element generates its own permutation of the slots and draws a value between ``j`` and ``j + 1``
    for the slot at rank ``j``; each slot stores its minimum value. One element therefore rarely supplies
    the minimum for two slots, which gives lower variance than MinHash. Each Fisher-Yates step is vectorised
    across all elements. A set exits early once its slots are filled, since later ranks cannot lower them.
    """
    signatures = np.full((len(hash_sets), num_slots), EMPTY_SLOT)
    elements = np.concatenate(hash_sets)
    set_ids = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    has_empty_slots = np.ones(len(hash_sets), bool)

    def draw_swaps_and_values(rank: int) -> tuple[np.ndarray, np.ndarray]:
        bits = random_draw(elements, rank)
        return (
            rank + ((bits >> 32) * (num_slots - rank) >> 32).view(np.int64),
            bits & 0xFFFFFFFF | rank << 32,
        )

    def update_signatures(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, values)
        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots] == EMPTY_SLOT
        ).any(axis=1)
        return has_empty_slots[set_ids]

    # Large sets fill every slot at the first rank, so only elements of small sets need a permutation in memory.
    swap_indices, values = draw_swaps_and_values(0)
    is_active = update_signatures(swap_indices, values)
    elements, set_ids = elements[is_active], set_ids[is_active]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    permutations[offsets + swap_indices[is_active]] = 0
    for rank in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, values = draw_swaps_and_values(rank)
        slots = permutations[offsets + swap_indices]
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_active = update_signatures(slots, values)
        elements, set_ids, offsets = (
            elements[is_active],
            set_ids[is_active],
            offsets[is_active],
        )
    return signatures


def band_keys(hash_sets: Sequence[np.ndarray], config: SimilarityConfig) -> np.ndarray:
    """Return an LSH bucket key per set and band, hashed from the band index and its part of the signature."""
    signatures = superminhash(hash_sets, config.bands * config.rows_per_band)
    keys = random_draw(np.arange(config.bands), 0)
    for row in np.split(signatures, config.rows_per_band, axis=1):
        keys = splitmix64_finalize(keys + row)
    return keys.view(np.int64)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle hash toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    The length is a power of two, so a longer bitmap can be XOR-folded to the length of a shorter one.
    """
    num_bits = max(64, 1 << (BITMAP_BITS_PER_SHINGLE * len(hashes) - 1).bit_length())
    flip_counts = np.bincount(
        (hashes & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def similarity_bounds(
    sizes: np.ndarray, bitmaps: Sequence[bytes], config: SimilarityConfig
) -> np.ndarray:
    """Return a matrix of pairwise upper bounds on Jaccard similarity, with 0 where the threshold cannot be met.

    The inputs must be sorted by ascending set size.
    """
    bounds = np.zeros((len(sizes), len(sizes)), np.float32)
    candidate_ends = np.searchsorted(sizes, sizes * 100 // config.percent, "right")
    for num_bytes, rows in groupby(
        range(len(sizes)), key=lambda row: len(bitmaps[row])
    ):
        rows = [row for row in rows if candidate_ends[row] > row + 1]
        if not rows:
            continue
        first_row = rows[0]
        candidates = (
            np.frombuffer(bitmap, np.uint64)
            for bitmap in bitmaps[first_row : candidate_ends[rows[-1]]]
        )
        folded = np.stack(
            [
                np.bitwise_xor.reduce(bitmap.reshape(-1, num_bytes // 8))
                for bitmap in candidates
            ]
        )
        for row in rows:
            diff_bits = (
                folded[row + 1 - first_row : candidate_ends[row] - first_row]
                ^ folded[row - first_row]
            )
            distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            size_sums = sizes[row] + sizes[row + 1 : candidate_ends[row]]
            twice_intersection = size_sums - distances
            twice_union = size_sums + distances
            bounds[row, row + 1 : candidate_ends[row]] = (
                config.is_met(twice_intersection, twice_union)
                * twice_intersection
                / twice_union
            )
    return np.maximum(bounds, bounds.T)
