"""Tests for SparseRows, the sparse feature matrix of a batch."""

import tracemalloc

import numpy as np
import pytest

from reviewlens.models.sparse import SparseRows


def test_take_is_zero_copy_when_selecting_all_rows_in_order():
    matrix = SparseRows.from_dense(np.arange(6.0).reshape(3, 2))
    assert SparseRows.side_by_side([matrix]).take(np.arange(3)).values is matrix.values
    assert matrix.take(np.array([2, 1, 0])).to_dense(np.arange(2)).tolist() == [
        [4, 5],
        [2, 3],
        [0, 1],
    ]
    assert matrix.take(np.array([0, 1])).to_dense(np.arange(2)).tolist() == [
        [0, 1],
        [2, 3],
    ]


@pytest.mark.parametrize(
    "height, width", [(3, 4), (2**15, 2**16 - 1), (2**15, 2**16), (2**20, 2**20)]
)
def test_counting_does_not_overflow_at_max_index(height, width):
    rows = np.array([height - 1, 0, height - 1])
    columns = np.array([width - 1, 1, width - 1])
    counts = SparseRows.counting(rows, columns, height, width)
    assert list(zip(counts.rows, counts.columns, counts.values)) == [
        (0, 1, 1),
        (height - 1, width - 1, 2),
    ]


def test_counting_limits_peak_memory_with_32_bit_sort_keys():
    rows, columns = np.random.default_rng(0).integers(50, size=(2, 500_000))
    tracemalloc.start()
    try:
        assert SparseRows.counting(rows, columns, 50, 50).values.sum() == len(rows)
        assert tracemalloc.get_traced_memory()[1] < 14 * len(rows)
    finally:
        tracemalloc.stop()
