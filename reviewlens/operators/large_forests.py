"""Distributed random forest training for datasets too large for a single task.

Spark ML stores every review as a dense row, and each task shuffles a dense histogram for every node. Task and node
counts both scale with the number of reviews, so shuffle volume grows quadratically. Here reviews stay sparse and
partition-local, and each level shuffles only nonzero counts. The algorithm follows Spark ML: Poisson bootstrap,
sqrt(n) features sampled per node, 32 bins, Gini impurity, and pruning of sibling leaves with the same prediction.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import unwrap_udt

from reviewlens.errors import SizeLimitError
from reviewlens.models.classifiers import LEAF, safe_divide
from reviewlens.operators.split import SEED
from reviewlens.operators.spooling import spool_results
from reviewlens.sources.small_tables import share

BINS = 32
# Bins are signed offsets from the zero bin, and each bin has one key per label.
KEYS_PER_SLOT = 2 * BINS * 2
SHARDS_PER_BLOCK = 4
# Target tasks per core across all concurrently trained forests. More are used if a task would get too many blocks.
TASKS_PER_CORE = 2
BLOCKS_PER_TASK = 8
# Lookups per batch and dense buffer size, chosen so that the working arrays fit in the CPU cache.
STEP_CELLS = 1 << 16
STEP_TABLE_BYTES = 1 << 19
# A task aggregates its buffered entries whenever it has this many.
TALLY_ENTRIES = 1 << 23
# Bits for an assignment's bootstrap draw count. Larger counts are split across several assignments.
DRAW_BITS = 2
MAX_DRAWS = 1 << DRAW_BITS
ENTRIES_PER_SLOT = KEYS_PER_SLOT << DRAW_BITS
# One lookup fetches the bins of this many features, when there are enough features to bundle.
BUNDLE = 8
MIN_BUNDLED_WIDTH = 1024
# Levels between persists of the node assignments. Persisting costs more than recomputing a few routing steps.
LEVELS_PER_STORE = 3

# Distinct keys in ascending order, and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]


class SparseBlock(NamedTuple):
    """One partition's labelled reviews in a CSR-like layout. ``lengths`` is the number of nonzeros in each row."""

    labels: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray


BLOCK_TYPES = SparseBlock(np.int8, np.int32, np.int32, np.float64)


class NodeAssignments(NamedTuple):
    """Assignments of reviews to active tree nodes. ``lengths`` is the number of assignments for each review.

    Each code holds the active node index in its high bits and the draw count minus one in its low ``DRAW_BITS`` bits.
    """

    lengths: np.ndarray
    codes: np.ndarray


PartitionState = tuple[SparseBlock, NodeAssignments]


class CandidateFeatures(NamedTuple):
    """The candidate split features of each active node: the first ``count`` features in its ``bundles``.

    A bundle is ``size`` consecutive features of ``shuffled``. Features are reshuffled at every level, so all subsets
    of ``count`` features are equally likely for a node, independent of its ancestors' samples.
    """

    shuffled: np.ndarray
    bundles: np.ndarray
    size: int
    count: int


class TreeLevel(NamedTuple):
    """All nodes at one depth, ordered by tree. The next level holds the two children of each split, in order.

    ``counts`` has one row per label, and ``last_bin`` is the highest bin routed to the left child.
    """

    tree: np.ndarray
    counts: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray


def grow_trees(
    examples_df: DataFrame,
    width: int,
    weights: np.ndarray,
    trees: int,
    min_leaf: int,
    max_depth: int,
    max_nodes: int,
    concurrent_forests: int = 1,
) -> pa.Table:
    """Train a random forest on ``features`` and ``label`` and return its nodes, ordered by tree.

    ``weights`` holds the class weights. ``concurrent_forests`` is the number of forests sharing the cluster and does
    not affect the resulting trees.
    """
    spark = examples_df.sparkSession
    with ExitStack() as cleanup:

        def persist_scoped(rdd: RDD) -> RDD:
            cleanup.callback(rdd.unpersist)
            # Serialised storage is compressed and would have to be decompressed at every level.
            return rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

        def broadcast_scoped(*payload: np.ndarray | CandidateFeatures) -> Broadcast:
            broadcast = share(spark, payload)
            cleanup.callback(broadcast.destroy)
            return broadcast

        blocks = persist_scoped(_build_blocks(examples_df))
        num_tasks = _choose_task_count(
            blocks.getNumPartitions(),
            spark.sparkContext.defaultParallelism,
            concurrent_forests,
        )
        num_shards = SHARDS_PER_BLOCK * blocks.getNumPartitions()
        cuts = np.full((width, BINS), np.inf)
        value_counts = (
            blocks.values()
            .flatMap(partial(_count_feature_values, width, num_tasks))
            .groupByKey(num_tasks)
        )
        for feature, bin_edges in (
            value_counts.values().flatMap(_compute_bin_edges_by_feature).collect()
        ):
            cuts[feature, : len(bin_edges)] = bin_edges
        zero_bins = (cuts < 0).sum(axis=1)

        state = persist_scoped(
            _map_blocks(blocks.partitionBy(num_tasks), partial(_bootstrap, cuts, trees))
        )
        levels = [
            _make_leaf_level(
                np.arange(trees, dtype=np.int32),
                state.map(partial(_count_root_labels, trees)).sum(),
            )
        ]
        rng, active_nodes, stale_rdd = (
            np.random.default_rng(SEED),
            np.arange(trees),
            blocks,
        )
        cached_state, routes = state, []
        while len(active_nodes) and len(levels) <= max_depth:
            level = levels[-1]
            genuine, deceptive = level.counts[:, active_nodes].astype(np.int64)
            nodes = broadcast_scoped(
                sample_candidate_features(rng, len(active_nodes), width),
                deceptive << 32 | genuine,
            )
            histograms = state.mapPartitions(
                partial(_build_histograms, nodes, num_shards)
            ).groupByKey(num_tasks)
            splits = (
                histograms.values()
                .map(partial(_find_best_splits, nodes, zero_bins, weights, min_leaf))
                .collect()
            )
            if state is cached_state:
                stale_rdd.unpersist()
            left_counts = np.zeros_like(level.counts)
            for node_ids, feature, last_bin, counts in splits:
                idx = active_nodes[node_ids]
                level.feature[idx], level.last_bin[idx], left_counts[:, idx] = (
                    feature,
                    last_bin,
                    counts,
                )

            is_split = level.feature != LEAF
            counts = np.stack(
                [left_counts[:, is_split], (level.counts - left_counts)[:, is_split]],
                axis=2,
            ).reshape(2, -1)
            levels.append(_make_leaf_level(level.tree[is_split].repeat(2), counts))
            can_split = (counts.min(axis=0) > 0) & (counts.sum(axis=0) >= 2 * min_leaf)
            children = np.full((len(active_nodes), 2), -1, np.int32)
            children[is_split[active_nodes]] = np.where(
                can_split, np.cumsum(can_split) - 1, -1
            ).reshape(-1, 2)
            feature = np.maximum(level.feature[active_nodes], 0).astype(
                np.min_scalar_type(width)
            )
            threshold = (
                2 * (level.last_bin[active_nodes] - zero_bins[feature]) + 1
            ).astype(np.int8)
            routes = [
                *routes,
                broadcast_scoped(*_build_routing_table(feature, threshold, children)),
            ]
            active_nodes, state = np.flatnonzero(can_split), _map_blocks(
                cached_state, partial(_route_to_children, routes, width)
            )
            if len(routes) == LEVELS_PER_STORE:
                stale_rdd, cached_state, routes = (
                    cached_state,
                    persist_scoped(state),
                    [],
                )

    _prune_redundant_leaves(levels, weights)
    if sum(len(level.tree) for level in levels) > max_nodes:
        raise SizeLimitError(f"more than {max_nodes} tree nodes")
    return pa.concat_tables(
        _build_tree_table(levels, tree, cuts, weights) for tree in range(trees)
    )


def sample_candidate_features(
    rng: np.random.Generator, nodes: int, width: int
) -> CandidateFeatures:
    """Shuffle the features and sample each node's bundles without replacement, using Floyd's algorithm."""
    num_candidates = math.ceil(math.sqrt(width))
    bundle_size = BUNDLE if width >= MIN_BUNDLED_WIDTH else 1
    sampled = np.empty(
        (math.ceil(num_candidates / bundle_size), nodes), np.min_scalar_type(width)
    )
    for slot, max_bundle in enumerate(
        range(width // bundle_size - len(sampled), width // bundle_size)
    ):
        choice = rng.integers(max_bundle + 1, size=nodes, dtype=sampled.dtype)
        sampled[slot] = np.where(
            (sampled[:slot] == choice).any(axis=0), max_bundle, choice
        )
    return CandidateFeatures(
        rng.permutation(width),
        np.ascontiguousarray(rng.permuted(sampled.T, axis=1)),
        bundle_size,
        num_candidates,
    )


def get_candidate_features(
    candidates: CandidateFeatures, nodes: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    bundle_idx, offset = np.divmod(slots, candidates.size)
    return candidates.shuffled[
        candidates.bundles[nodes, bundle_idx] * candidates.size + offset
    ]


def _choose_task_count(blocks: int, num_cores: int, concurrent_forests: int) -> int:
    """Choose just enough tasks to keep the forest's cores busy, since each task shuffles its counts at every level."""
    target_tasks = max(
        math.ceil(TASKS_PER_CORE * num_cores / concurrent_forests),
        math.ceil(blocks / BLOCKS_PER_TASK),
    )
    return min(target_tasks, blocks, num_cores)


def _map_blocks(blocks: RDD, func: Callable[[tuple], PartitionState]) -> RDD:
    """Like ``map``, but read all of a partition's few blocks before emitting output. See ``spooling`` for why."""
    return blocks.mapPartitions(lambda partition: map(func, list(partition)))


def _build_blocks(examples_df: DataFrame) -> RDD:
    """Return an RDD with one ``(partition index, SparseBlock)`` pair per non-empty partition."""
    vector = unwrap_udt("features")
    unwrapped_df = examples_df.select(
        "label", vector["indices"].alias("indices"), vector["values"].alias("values")
    )
    schema = ", ".join(f"`{name}` binary" for name in SparseBlock._fields)
    packed_df = unwrapped_df.mapInArrow(
        lambda batches: spool_results(_pack_batches(batches)), schema
    )
    return packed_df.rdd.mapPartitionsWithIndex(_unpack_block)


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["values"]).to_numpy()
        values = batch["values"].flatten().to_numpy()
        # Dense vectors have null indices.
        columns = _positions_within_runs(lengths)
        is_sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
        columns[is_sparse.repeat(lengths)] = batch["indices"].flatten().to_numpy()
        nonzero = np.flatnonzero(values != 0)
        arrays = (
            batch["label"].to_numpy(),
            _filtered_run_lengths(lengths, nonzero),
            columns.take(nonzero),
            values.take(nonzero),
        )
        packed = [
            [array.astype(dtype).tobytes()] for array, dtype in zip(arrays, BLOCK_TYPES)
        ]
        yield pa.record_batch(packed, SparseBlock._fields)


def _unpack_block(
    number: int, packed: Iterable[Row]
) -> Iterator[tuple[int, SparseBlock]]:
    if fields := list(zip(*packed)):
        yield number, SparseBlock(
            *(
                np.frombuffer(b"".join(chunks), dtype)
                for chunks, dtype in zip(fields, BLOCK_TYPES)
            )
        )


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each entry's offset within its run, given the run lengths."""
    return np.arange(lengths.sum()) - (np.cumsum(lengths) - lengths).repeat(lengths)


def _filtered_run_lengths(lengths: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Return the run lengths after filtering to the entry indices in ``kept``, which must be sorted."""
    return np.diff(kept.searchsorted(np.cumsum(lengths)), prepend=0).astype(np.int32)


def _count_feature_values(
    width: int, shards: int, block: SparseBlock
) -> Iterator[tuple[int, KeyCounts]]:
    """Compute value counts per feature, rounding to 16 significant bits to limit cardinality.

    Rounding also zeroes the low 32 bits, so one key can hold the feature index and the value's high 32 bits.
    """
    mantissa, exponent = np.frexp(block.values)
    rounded = np.ldexp(np.rint(mantissa * 2**16), exponent - 16)
    keys = block.columns.astype(np.uint64) << 32 | rounded.view(np.uint64) >> 32
    return _shard_counts(np.unique(keys, return_counts=True), width, 1 << 32, shards)


def _shard_counts(
    key_counts: KeyCounts, num_groups: int, keys_per_group: int, shards: int
) -> Iterator[tuple[int, KeyCounts]]:
    """Range-partition the counts by group, where a group is a feature or node with a contiguous key range."""
    keys, counts = key_counts
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    bounds = (np.arange(shards + 1) * num_groups // shards * keys_per_group).astype(
        keys.dtype
    )
    for shard, (start, end) in enumerate(pairwise(keys.searchsorted(bounds))):
        if start < end:
            yield shard, (keys[start:end], counts[start:end])


def _starts(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal keys."""
    return np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]


def _sort_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and counts by key. Pairs that fit in 64 bits are packed first, which is much faster than argsort."""
    count_bits = int(counts.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + count_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys.take(order), counts.take(order)
    packed = keys.astype(np.uint64) << count_bits | counts.astype(np.uint64)
    packed.sort()
    return (packed >> count_bits).astype(keys.dtype), (
        packed & ((1 << count_bits) - 1)
    ).astype(counts.dtype)


def _merge_counts(*tallies: KeyCounts) -> KeyCounts:
    keys, counts = _sort_by_key(*map(np.concatenate, zip(*tallies)))
    run_starts = np.flatnonzero(_starts(keys))
    cum_counts = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return keys[run_starts], np.diff(cum_counts[np.append(run_starts, len(keys))])


def _compute_bin_edges_by_feature(
    tallies: Iterable[KeyCounts],
) -> Iterator[tuple[int, np.ndarray]]:
    keys, counts = _merge_counts(*tallies)
    features = keys >> 32
    values = (keys << 32).view(float)
    for start, end in pairwise([*np.flatnonzero(_starts(features)), len(keys)]):
        order = start + np.argsort(values[start:end], kind="stable")
        yield int(features[start]), _compute_bin_edges((values[order], counts[order]))


def _compute_bin_edges(value_counts: KeyCounts) -> np.ndarray:
    """Place bin edges around zero and at quantiles of the nonzero values, or between all values if there are few."""
    zero_idx = np.searchsorted(value_counts[0], 0)
    values, counts = (np.insert(array, zero_idx, 0) for array in value_counts)
    edge_idx = np.arange(len(values) - 1)
    if len(values) > BINS:
        zero_edge_idx = np.intersect1d(edge_idx, [zero_idx - 1, zero_idx])
        probabilities = np.linspace(0, 1, BINS + 1 - len(zero_edge_idx))[1:-1]
        quantile_idx = np.searchsorted(np.cumsum(counts), probabilities * counts.sum())
        edge_idx = np.union1d(zero_edge_idx, np.minimum(quantile_idx, edge_idx[-1]))
    return (values[edge_idx] + values[edge_idx + 1]) / 2


def _bootstrap(
    cuts: np.ndarray, trees: int, numbered: tuple[int, SparseBlock]
) -> PartitionState:
    """Assign a bootstrap sample to each tree's root, and encode each value as ``2 * (bin - zero_bin) + label``."""
    partition_id, block = numbered
    cut_idx = block.columns.astype(np.intp) * BINS
    for step in BINS >> np.arange(1, BINS.bit_length()):
        cut_idx += step * (cuts.take(cut_idx + (step - 1)) < block.values)
    bins = cut_idx % BINS - (cuts < 0).sum(axis=1).take(block.columns)
    values = (2 * bins + block.labels.repeat(block.lengths)).astype(np.int8)

    draws = (
        np.random.default_rng([SEED, partition_id + 1])
        .poisson(size=(len(block.labels), trees))
        .astype(np.int8)
    )
    draw_chunks = np.hstack(
        [
            np.clip(draws - offset, 0, MAX_DRAWS)
            for offset in range(0, max(draws.max(), 1), MAX_DRAWS)
        ]
    )
    sampled_idx = np.flatnonzero(draw_chunks > 0)
    codes = (sampled_idx % trees).astype(np.int32) << DRAW_BITS | draw_chunks.take(
        sampled_idx
    ) - 1
    assignments = NodeAssignments(
        _filtered_run_lengths(np.full(*draw_chunks.shape), sampled_idx), codes
    )
    return (
        block._replace(
            columns=block.columns.astype(np.min_scalar_type(len(cuts))), values=values
        ),
        assignments,
    )


def _draws(codes: np.ndarray) -> np.ndarray:
    return (codes & (MAX_DRAWS - 1)) + 1


def _count_root_labels(trees: int, state: PartitionState) -> np.ndarray:
    block, assignments = state
    keys = 2 * (assignments.codes >> DRAW_BITS) + block.labels.repeat(
        assignments.lengths
    )
    return np.bincount(keys, _draws(assignments.codes), 2 * trees).reshape(-1, 2).T


def _make_leaf_level(tree: np.ndarray, counts: np.ndarray) -> TreeLevel:
    return TreeLevel(
        tree,
        counts.astype(np.int32),
        np.full(len(tree), LEAF, np.int32),
        np.zeros(len(tree), np.int8),
    )


def _iter_dense_batches(
    block: SparseBlock, visits: NodeAssignments, width: int, lookups: int
) -> Iterator[tuple[np.ndarray, NodeAssignments]]:
    """Yield a dense buffer and node assignments for each batch of reviews. The next batch overwrites the buffer."""
    num_rows = len(block.labels)
    batch_size = max(
        1,
        min(
            num_rows,
            STEP_TABLE_BYTES // width,
            STEP_CELLS * num_rows // (lookups * len(visits.codes) + 1),
        ),
    )
    dense = np.zeros(batch_size * width, np.int8)
    row_bounds = [*range(0, num_rows, batch_size), num_rows]
    flat_idx = (np.arange(num_rows) % batch_size * width).repeat(
        block.lengths
    ) + block.columns
    offsets = (
        np.append(0, np.cumsum(lengths))[row_bounds].tolist()
        for lengths in (block.lengths, visits.lengths)
    )
    for row_slice, entry_slice, code_slice in zip(
        *(map(slice, bounds, bounds[1:]) for bounds in (row_bounds, *offsets))
    ):
        dense[flat_idx[entry_slice]] = block.values[entry_slice]
        yield dense, NodeAssignments(
            visits.lengths[row_slice], visits.codes[code_slice]
        )
        dense[flat_idx[entry_slice]] = 0


def _flat_indices(
    dense: np.ndarray, width: int, lengths: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Convert column indices to flat indices into ``dense``. ``lengths`` is the number of lookups in each row."""
    row_starts = np.arange(0, len(lengths) * width, width).astype(
        np.min_scalar_type(len(dense) - 1)
    )
    return row_starts.repeat(lengths) + columns


def _key_dtype(candidates: CandidateFeatures) -> np.dtype:
    return np.promote_types(
        np.uint32,
        np.min_scalar_type(
            candidates.bundles.size * candidates.size * ENTRIES_PER_SLOT
        ),
    )


def _encode_single_entries(
    candidates: CandidateFeatures, block: SparseBlock, visits: NodeAssignments
) -> Iterator[np.ndarray]:
    """Encode each assignment's nonzero candidate values as (node, candidate feature, bin, label, draw count) keys."""
    width = len(candidates.shuffled)
    key_dtype = _key_dtype(candidates)
    zero_bin_keys = (
        np.arange(candidates.count, dtype=key_dtype)[:, None] * ENTRIES_PER_SLOT
        + ENTRIES_PER_SLOT // 2
    )
    reordered = block._replace(
        columns=np.argsort(candidates.shuffled).take(block.columns)
    )
    for dense, (lengths, codes) in _iter_dense_batches(
        reordered, visits, width, candidates.count
    ):
        node_ids = codes >> DRAW_BITS
        columns = np.ascontiguousarray(candidates.bundles.take(node_ids, axis=0).T)
        values = dense.take(_flat_indices(dense, width, lengths, columns))
        keys = values.astype(key_dtype) << DRAW_BITS
        keys += zero_bin_keys
        keys += node_ids.astype(key_dtype) * (candidates.count * ENTRIES_PER_SLOT) + (
            codes & (MAX_DRAWS - 1)
        ).astype(key_dtype)
        yield keys[values != 0]


def _encode_bundled_entries(
    candidates: CandidateFeatures, block: SparseBlock, visits: NodeAssignments
) -> Iterator[np.ndarray]:
    """Like ``_encode_single_entries``, but for wide feature spaces. Most bundles are all zeros and are skipped."""
    shuffled, bundles, bundle_size, _ = candidates
    bundles_per_row = math.ceil(len(shuffled) / bundle_size)
    bundles_per_node = bundles.shape[1]
    key_dtype = _key_dtype(candidates)
    reordered = block._replace(
        columns=np.argsort(shuffled).astype(block.columns.dtype).take(block.columns)
    )
    for dense, (lengths, codes) in _iter_dense_batches(
        reordered, visits, bundles_per_row * bundle_size, bundles_per_node
    ):
        dense = dense.view(f"i{bundle_size}")
        node_ids = codes >> DRAW_BITS
        flat_idx = _flat_indices(
            dense,
            bundles_per_row,
            lengths * bundles_per_node,
            bundles.take(node_ids, axis=0).ravel(),
        )
        lookup_idx = _sparse_flatnonzero((dense != 0).take(flat_idx, mode="wrap"))
        values = dense.take(flat_idx.take(lookup_idx)).view(np.int8)
        nonzero = (values != 0).nonzero()[0]
        values = values.take(nonzero)
        bundle_idx = nonzero // bundle_size
        lookup_idx = lookup_idx.take(bundle_idx).astype(key_dtype)
        code_idx = lookup_idx // bundles_per_node
        code = codes.take(code_idx).astype(key_dtype)
        slot = (
            ((code >> DRAW_BITS) - code_idx) * bundles_per_node + lookup_idx
        ) * bundle_size + (nonzero - bundle_idx * bundle_size).astype(key_dtype)
        yield slot * ENTRIES_PER_SLOT + (code & (MAX_DRAWS - 1)) + (
            (values + 2 * BINS).astype(key_dtype) << DRAW_BITS
        )


def _sparse_flatnonzero(flags: np.ndarray) -> np.ndarray:
    """Return the indices of true values in a sparse mask, bit-packing it to skip eight false values at a time."""
    packed = np.packbits(flags)
    byte_idx = (packed != 0).nonzero()[0]
    bit_idx = np.unpackbits(packed.take(byte_idx)).view(bool).nonzero()[0]
    return byte_idx.take(bit_idx >> 3) << 3 | bit_idx & 7


def _build_histograms(
    nodes: Broadcast, shards: int, states: Iterable[PartitionState]
) -> Iterator[tuple[int, KeyCounts]]:
    """Count reviews by node, candidate feature, bin and label, sharded by node. The zero bin is omitted."""
    candidates, _ = nodes.value
    num_nodes, bundles_per_node = candidates.bundles.shape
    encode = _encode_bundled_entries if candidates.size > 1 else _encode_single_entries
    for entries in _rebatch_arrays(
        chunk for state in states for chunk in encode(candidates, *state)
    ):
        entries.sort()
        run_starts = np.flatnonzero(_starts(entries))
        unique_entries = entries.take(run_starts)
        cum_counts = np.cumsum(
            np.diff(run_starts, append=len(entries))
            * _draws(unique_entries).astype(np.int8)
        )
        keys = unique_entries >> DRAW_BITS
        key_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        key_counts = keys.take(key_ends), np.diff(cum_counts.take(key_ends), prepend=0)
        yield from _shard_counts(
            key_counts,
            num_nodes,
            bundles_per_node * candidates.size * KEYS_PER_SLOT,
            shards,
        )


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into non-empty batches of about ``TALLY_ENTRIES`` entries."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= TALLY_ENTRIES:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _find_best_splits(
    nodes: Broadcast,
    zero_bins: np.ndarray,
    weights: np.ndarray,
    min_leaf: int,
    histograms: Iterable[KeyCounts],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's nodes with positive gain, plus each best split's feature, last left bin and left counts."""
    candidates, totals = nodes.value
    keys, counts = _sort_by_key(*map(np.concatenate, zip(*histograms)))
    # Pack both label counts into one int64 so that each sum and lookup handles both at once.
    cum_counts = np.zeros(len(keys) + 1, np.int64)
    np.cumsum(
        counts.astype(np.int64) << (keys & 1).astype(np.int8) * 32, out=cum_counts[1:]
    )
    bounds = np.flatnonzero(np.append(_starts(keys >> 1), True))
    cum_counts = cum_counts.take(bounds)
    bin_keys = keys.take(bounds[:-1])
    candidate_ids = bin_keys // KEYS_PER_SLOT
    slots_per_node = candidates.bundles.shape[1] * candidates.size
    bins = ((bin_keys - candidate_ids * KEYS_PER_SLOT) >> 1).astype(np.int8) - BINS
    node_ids = candidate_ids // slots_per_node
    slot = candidate_ids - node_ids * slots_per_node

    # Each split separates a bin and all bins further from zero from the rest, so the zero bin's count is not needed.
    is_first = _starts(candidate_ids)
    is_positive = bins > 0
    boundary_counts = cum_counts.take(np.flatnonzero(np.append(is_first, True)))
    count_offset = boundary_counts.take(np.cumsum(is_first) - ~is_positive)
    total = totals.take(node_ids)
    left = np.where(is_positive, cum_counts[:-1] + total, cum_counts[1:]) - count_offset
    left, right = _unpack_label_counts(left), _unpack_label_counts(total - left)
    is_valid = (np.minimum(left[0] + left[1], right[0] + right[1]) >= min_leaf) & (
        slot < candidates.count
    )
    gain = _gini_gain(left, right, weights) * is_valid

    node_starts = np.flatnonzero(_starts(node_ids))
    max_gain = np.maximum.reduceat(gain, node_starts).repeat(
        np.diff(node_starts, append=len(node_ids))
    )
    best = np.flatnonzero((gain == max_gain) & (gain > 0))
    best = best[_starts(node_ids[best])]
    feature = get_candidate_features(candidates, node_ids[best], slot[best]).astype(
        np.int32
    )
    last_bin = (
        np.where(
            is_positive[best],
            np.maximum(bins[best - 1], 0) * ~is_first[best],
            bins[best],
        )
        + zero_bins[feature]
    )
    return (
        node_ids[best].astype(np.int32),
        feature,
        last_bin.astype(np.int8),
        left[:, best].astype(np.int32),
    )


def _unpack_label_counts(packed: np.ndarray) -> np.ndarray:
    """Unpack the low and high 32 bits of each int64 into one row of counts per label."""
    return (
        packed.astype("<i8", copy=False)
        .view("<i4")
        .reshape(-1, 2)
        .T.astype(float, order="C")
    )


def _gini_gain(left: np.ndarray, right: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity decrease times the node weight; exactly 0 if both children have the same class ratio."""
    cross_diff = (left[0] * right[1] - left[1] * right[0]) * (weights[0] * weights[1])
    left_weight, right_weight = (
        counts[0] * weights[0] + counts[1] * weights[1] for counts in (left, right)
    )
    return safe_divide(
        2 * cross_diff * cross_diff,
        left_weight * right_weight * (left_weight + right_weight),
    )


def _build_routing_table(
    feature: np.ndarray, threshold: np.ndarray, children: np.ndarray
) -> list[np.ndarray]:
    """Return one level's splits, padded with a sentinel node -1 that routes finished assignments back to itself."""
    return [
        np.pad(feature, (0, 1)),
        np.pad(threshold, (0, 1)),
        np.pad(children.ravel(), (0, 2), constant_values=-1),
    ]


def _route_to_children(
    routes: Sequence[Broadcast], width: int, state: PartitionState
) -> PartitionState:
    """Move every review down one level per routing table, and drop assignments that have reached a leaf."""
    (block, assignments), routed_codes = state, []
    # Indexing needs intp. Upcast the routing tables, since there are far fewer nodes than assignments.
    splits = [
        (route.value[0].astype(np.intp), route.value[1], route.value[2].astype(np.intp))
        for route in routes
    ]
    for dense, (lengths, codes) in _iter_dense_batches(
        block, assignments, width, lookups=4
    ):
        node_ids = (codes >> DRAW_BITS).astype(np.intp)
        row_starts = np.arange(0, len(lengths) * width, width).repeat(lengths)
        for feature, threshold, children in splits:
            flat_idx = feature.take(node_ids, mode="wrap")
            flat_idx += row_starts
            goes_right = dense.take(flat_idx, mode="wrap") > threshold.take(
                node_ids, mode="wrap"
            )
            node_ids += node_ids
            node_ids += goes_right
            node_ids = children.take(node_ids, mode="wrap")
        routed_codes.append(
            node_ids.astype(np.int32) << DRAW_BITS | codes & (MAX_DRAWS - 1)
        )
    codes = np.concatenate(routed_codes)
    at_leaf = codes < 0
    return block, NodeAssignments(
        assignments.lengths
        - _filtered_run_lengths(assignments.lengths, np.flatnonzero(at_leaf)),
        codes[~at_leaf],
    )


def _prune_redundant_leaves(levels: list[TreeLevel], weights: np.ndarray) -> None:
    for depth in reversed(range(1, len(levels))):
        parents, level = levels[depth - 1], levels[depth]
        is_leaf = level.feature == LEAF
        prediction = level.counts[1] * weights[1] > level.counts[0] * weights[0]
        is_redundant = (
            is_leaf[::2] & is_leaf[1::2] & (prediction[::2] == prediction[1::2])
        )
        parents.feature[np.flatnonzero(parents.feature != LEAF)[is_redundant]] = LEAF
        levels[depth] = TreeLevel(
            *(array.compress(~is_redundant.repeat(2), axis=-1) for array in level)
        )


def _build_tree_table(
    levels: Sequence[TreeLevel], tree: int, cuts: np.ndarray, weights: np.ndarray
) -> pa.Table:
    """Build a table of one tree's nodes, numbered from 0 in breadth-first order."""
    spans = [
        slice(*level.tree.searchsorted(np.array([tree, tree + 1], np.int32)))
        for level in levels
    ]
    _, counts, feature, last_bin = (
        np.concatenate(
            [array[..., span] for array, span in zip(arrays, spans)], axis=-1
        )
        for arrays in zip(*levels)
    )
    is_split = feature != LEAF
    counts = counts.astype(np.int64)
    right_child = 2 * np.cumsum(is_split, dtype=np.int32) * is_split
    gain = np.zeros(len(is_split))
    node_weight = weights @ counts
    gain[is_split] = _gini_gain(counts[:, 1::2], counts[:, 2::2], weights)
    return pa.table(
        {
            "id": np.arange(len(is_split), dtype=np.int32),
            "reviews": counts.sum(axis=0, dtype=np.int32),
            "gain": gain,
            "feature": feature,
            "cut": np.where(is_split, cuts[feature, last_bin], 0),
            "left": right_child - is_split,
            "right": right_child,
            "vote": np.where(
                node_weight > 0, safe_divide(counts[1] * weights[1], node_weight), 0.5
            ),
        }
    )
