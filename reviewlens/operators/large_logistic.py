"""Logistic regression for large datasets, with an iteration count that does not grow with the dataset size.

As the dataset grows, regularisation does less to offset highly correlated terms, so plain L-BFGS needs more
iterations. This solver preconditions L-BFGS with a Hessian estimate. Only that estimate uses a sample of the
reviews: the loss and gradient are summed over all of them, so the optimum is that of the full dataset.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import unwrap_udt

from reviewlens.models.classifiers import sigmoid
from reviewlens.models.sparse import SparseRows
from reviewlens.operators.split import SEED
from reviewlens.operators.spooling import spool_results

# Entries per batch, chosen so that the working arrays fit in the CPU cache.
BATCH_ENTRIES = 100_000
ROWS_PER_TASK = 250_000

HESSIAN_SAMPLE_ROWS = 30_000
HESSIAN_TASKS = 4
# The Hessian is accumulated and factorised in bands of this many rows.
BAND_SIZE = 512
# Cost of accumulating one pair of sparse entries, relative to one multiply-add in a dense matrix product.
SPARSE_PAIR_COST = 2000
# Keeps the Hessian estimate positive definite in single precision.
DIAGONAL_MARGIN = 1.0001
# The Hessian changes most in early iterations, so it is estimated at the start, after warm-up, and then rarely.
WARMUP_ITERATIONS = 6
HESSIAN_REFRESH_INTERVAL = 50

# The fit has converged when the next step's predicted relative decrease in the objective is below this value.
TOLERANCE = 1e-13
SUFFICIENT_DECREASE = 1e-4
STEP_LENGTHS = 0.5 ** np.arange(30)

Preconditioner = Callable[[np.ndarray], np.ndarray]


class SparseBatch(NamedTuple):
    """A batch of labelled reviews in a CSR-like layout. Each row ends with a constant 1 for the intercept."""

    labels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Solution(NamedTuple):
    coefficients: np.ndarray
    intercept: float
    rounds: int
    converged: bool


def minimise_log_loss(
    vectors_df: DataFrame,
    blocks: Sequence[str],
    width: int,
    num_rows: int,
    weights: np.ndarray,
    max_rounds: int,
) -> Solution:
    """Minimise the class-weighted log loss of ``label`` plus the L2 penalty ``0.5 * ||coefficients||^2``."""
    dtypes = SparseBatch(np.uint8, np.int32, np.min_scalar_type(width), np.float32)
    packed_df = vectors_df.select(
        "label", *(unwrap_udt(block).alias(block) for block in blocks)
    ).mapInArrow(
        lambda batches: spool_results(_pack_batches(blocks, dtypes, batches)),
        ", ".join(f"`{name}` binary" for name in SparseBatch._fields),
    )
    num_tasks = max(
        vectors_df.sparkSession.sparkContext.defaultParallelism,
        num_rows // ROWS_PER_TASK,
    )
    unpacked_rdd = packed_df.rdd.mapPartitions(
        lambda rows: spool_results(_unpack_arrays(dtypes, row) for row in rows)
    )
    cached_rdd = unpacked_rdd.coalesce(num_tasks).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        return _run_lbfgs(
            cached_rdd.map(lambda arrays: SparseBatch(*arrays)),
            width,
            weights,
            max_rounds,
        )
    finally:
        cached_rdd.unpersist()


def _pack_batches(
    blocks: Sequence[str], dtypes: SparseBatch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        num_entries = len(batch) + sum(
            len(batch[block].field("values").flatten()) for block in blocks
        )
        chunk_size = len(batch) * BATCH_ENTRIES // max(num_entries, 1) + 1
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            ones = SparseRows.from_dense(np.ones((len(chunk), 1)))
            features = SparseRows.side_by_side(
                [*(SparseRows.from_vectors(chunk[block]) for block in blocks), ones]
            )
            order = np.argsort(features.rows, kind="stable")
            arrays = (
                chunk["label"].to_numpy(),
                np.bincount(features.rows),
                features.columns[order],
                features.values[order],
            )
            yield pa.record_batch(
                [
                    [array.astype(dtype).tobytes()]
                    for array, dtype in zip(arrays, dtypes)
                ],
                SparseBatch._fields,
            )


def _unpack_arrays(dtypes: SparseBatch, packed: Row) -> list[np.ndarray]:
    return [np.frombuffer(buffer, dtype) for buffer, dtype in zip(packed, dtypes)]


def _run_lbfgs(
    batches: RDD, width: int, weights: np.ndarray, max_rounds: int
) -> Solution:
    penalty_mask = np.append(np.ones(width), 0)

    def evaluate_objective(point: np.ndarray) -> tuple[float, float, np.ndarray]:
        sums = batches.map(partial(_sums, point, weights)).sum()
        return (
            sums[0] + penalty_mask @ point**2 / 2,
            sums[1],
            sums[2:] + penalty_mask * point,
        )

    point, iteration = np.zeros(width + 1), 0
    loss, curvature, gradient = evaluate_objective(point)
    while iteration < max_rounds:
        if iteration == 0 or iteration % HESSIAN_REFRESH_INTERVAL == WARMUP_ITERATIONS:
            precondition = _build_preconditioner(
                _estimate_hessian(
                    batches, point, weights, HESSIAN_SAMPLE_ROWS / curvature
                )
            )
            history = []
        direction = _compute_search_direction(gradient, history, precondition)
        descent_rate = -gradient @ direction
        if descent_rate <= 2 * TOLERANCE * loss:
            return Solution(point[:-1], point[-1], iteration, converged=True)
        for step_length in STEP_LENGTHS:
            next_loss, curvature, next_gradient = evaluate_objective(
                point + step_length * direction
            )
            if next_loss <= loss - SUFFICIENT_DECREASE * step_length * descent_rate:
                break
        else:
            break
        history.append((step_length * direction, next_gradient - gradient))
        point, loss, gradient, iteration = (
            point + step_length * direction,
            next_loss,
            next_gradient,
            iteration + 1,
        )
    return Solution(point[:-1], point[-1], iteration, converged=False)


def _compute_search_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Preconditioner,
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over past (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = precondition(direction)
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ precondition(grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _compute_margins(point: np.ndarray, batch: SparseBatch) -> np.ndarray:
    return np.add.reduceat(
        point.take(batch.columns) * batch.values,
        np.cumsum(batch.lengths) - batch.lengths,
    )


def _sums(point: np.ndarray, weights: np.ndarray, batch: SparseBatch) -> np.ndarray:
    """Return the batch's loss, summed second derivatives with respect to the margins, and gradient as one array."""
    batch = batch._replace(
        columns=batch.columns.astype(np.intp), values=batch.values.astype(float)
    )
    margins = _compute_margins(point, batch)
    row_weights = weights[batch.labels]
    probs = sigmoid(margins)
    loss = row_weights @ np.logaddexp(0, np.where(batch.labels, -margins, margins))
    grad_terms = (row_weights * (probs - batch.labels)).repeat(
        batch.lengths
    ) * batch.values
    return np.concatenate(
        [
            [loss, row_weights @ (probs * (1 - probs))],
            np.bincount(batch.columns, grad_terms, len(point)),
        ]
    )


def _estimate_hessian(
    batches: RDD, point: np.ndarray, weights: np.ndarray, sampling_rate: float
) -> list[np.ndarray]:
    """Estimate the lower triangle of the loss Hessian as row bands, importance-sampling reviews by curvature."""
    band_starts = range(0, len(point), BAND_SIZE)

    def sample_partition(
        partition_id: int, partition: Iterable[SparseBatch]
    ) -> Iterator[tuple[int, tuple]]:
        rng = np.random.default_rng([SEED, partition_id])
        for shuffle_key, batch in enumerate(partition, start=partition_id):
            probs = sigmoid(_compute_margins(point, batch))
            curvature = weights[batch.labels] * probs * (1 - probs)
            row_mask = rng.random(len(curvature)) < sampling_rate * curvature
            lengths = batch.lengths[row_mask]
            entry_mask = row_mask.repeat(batch.lengths)
            scale = (
                np.sqrt(np.maximum(curvature[row_mask], 1 / sampling_rate))
                .astype(np.float32)
                .repeat(lengths)
            )
            yield shuffle_key, (
                lengths,
                batch.columns[entry_mask],
                batch.values[entry_mask] * scale,
            )

    def compute_partial_hessian(
        samples: Iterable[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        if not (samples := list(samples)):
            return
        lengths, columns, values = map(np.concatenate, zip(*samples))
        rows = np.arange(len(lengths)).repeat(lengths)
        bands = dict.fromkeys(band_starts, 0)
        for first_row in range(0, len(lengths) + 1, 4 * BAND_SIZE):
            chunk = slice(*rows.searchsorted([first_row, first_row + 4 * BAND_SIZE]))
            for start, band in zip(
                band_starts,
                _sum_outer_products(
                    rows[chunk] - first_row, columns[chunk], values[chunk], len(point)
                ),
            ):
                bands[start] += band
        yield from bands.items()

    keyed_samples = batches.mapPartitionsWithIndex(
        lambda partition_id, partition: spool_results(
            sample_partition(partition_id, partition)
        )
    )
    samples = keyed_samples.partitionBy(HESSIAN_TASKS).values()
    band_sums = (
        samples.mapPartitions(compute_partial_hessian)
        .reduceByKey(add, len(band_starts), lambda start: start // BAND_SIZE)
        .collectAsMap()
    )
    return [np.array(band_sums.pop(start)) for start in band_starts]


def _sum_outer_products(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield row bands of ``X.T @ X``, valid in the lower triangle only. Columns must be sorted within each row.

    Very sparse input is multiplied entry by entry, since a dense product would mostly multiply zeros.
    """
    num_rows = rows.max(initial=0) + 1
    row_starts = rows.searchsorted(rows)
    pair_counts = np.arange(len(rows)) - row_starts + 1
    if pair_counts.sum() * SPARSE_PAIR_COST > num_rows * width**2:
        dense = np.zeros((width, num_rows), np.float32)
        dense[columns, rows] = values
        yield from (
            dense[start : start + BAND_SIZE] @ dense[: start + BAND_SIZE].T
            for start in range(0, width, BAND_SIZE)
        )
        return
    for start in range(0, width, BAND_SIZE):
        end = min(start + BAND_SIZE, width)
        entry_idx = np.flatnonzero((columns >= start) & (columns < end))
        counts = pair_counts[entry_idx]
        paired_idx = np.arange(counts.sum()) + (
            row_starts[entry_idx] - np.cumsum(counts) + counts
        ).repeat(counts)
        flat_idx = ((columns[entry_idx].astype(np.intp) - start) * end).repeat(
            counts
        ) + columns.take(paired_idx)
        sums = np.bincount(
            flat_idx,
            values[entry_idx].repeat(counts) * values.take(paired_idx),
            (end - start) * end,
        )
        yield sums.astype(np.float32).reshape(-1, end)


def _build_preconditioner(bands: Sequence[np.ndarray]) -> Preconditioner:
    """Return a solver for the regularised Hessian. The Cholesky factorisation overwrites ``bands`` to avoid a copy."""
    spans = [slice(band.shape[1] - len(band), band.shape[1]) for band in bands]
    inverses = []
    for band, span in zip(bands, spans):
        diag_block = band[:, span].astype(float)
        np.fill_diagonal(diag_block, diag_block.diagonal() * DIAGONAL_MARGIN + 1)
        for prev_band, prev_span, inverse in zip(bands, spans, inverses):
            band[:, prev_span] = (
                band[:, prev_span]
                - band[:, : prev_span.start] @ prev_band[:, : prev_span.start].T
            ) @ inverse.T
        diag_block -= band[:, : span.start] @ band[:, : span.start].T
        inverses.append(
            np.linalg.inv(np.linalg.cholesky(diag_block)).astype(np.float32)
        )

    def solve(vector: np.ndarray) -> np.ndarray:
        result = vector.astype(np.float32)
        factors = list(zip(bands, spans, inverses))
        for band, span, inverse in factors:
            result[span] = inverse @ (
                result[span] - band[:, : span.start] @ result[: span.start]
            )
        for band, span, inverse in reversed(factors):
            result[span] = result[span] @ inverse
            result[: span.start] -= result[span] @ band[:, : span.start]
        return result.astype(float)

    return solve
