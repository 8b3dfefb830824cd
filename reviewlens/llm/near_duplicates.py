"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact Jaccard verification, and union-find.

A bucket of ``n`` near-duplicates has ``n * n`` edges, but ``n`` suffice to connect it. Edges are found in three passes:

1. Buckets are partitioned into tiles, and each tile emits only a spanning forest of its most likely pairs. Each band
   partitions differently, so a few pairs per document connect a component of any size, and only those are verified.
2. The other candidate pairs are verified if their two documents are still in different components.
3. If a bucket still spans several components, the documents outside its largest one are compared with
   all members, tile by tile. This pass is exhaustive, so it covers any candidate the earlier passes skipped.
   Large buckets are first pruned of documents that have too much unique text to match.

Comparisons within buckets use only small bitmaps. Texts are shuffled only for pairs the bitmaps cannot rule out.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from reviewlens.llm.batches import split_batches, iter_utf8_bytes
from reviewlens.llm.components import IncrementalGraph
from reviewlens.llm.joins import salted_join, broadcast_if_small, exclude_ids
from reviewlens.llm.shingle_sketches import (
    SimilarityConfig,
    band_keys,
    parity_bitmap,
    shingle_hashes,
    shingles,
    similarity_bounds,
)
from reviewlens.sources.storage import Folder, materialize, scratch_folder

TILE_SIZE = 512
SMALL_TILE_SIZE = 128
FIRST_CHOICES = 3
PAIRS_PER_BATCH = 10_000
# Sketching a short text keeps a full permutation per shingle in memory: about 100 bytes per byte of text.
SKETCHED_BYTES = 1 << 18
MEMBER = ("bucket", "doc_id", "component_id")

Batches = Iterator[pa.RecordBatch]
PairSelector = Callable[[list[dict], np.ndarray], Iterable[tuple[int, int]]]


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per integer id.

    ``component_id`` is the smallest id reachable through verified edges, and that document is the one kept.
    Texts are not truncated. Null, empty and blank texts have no shingles and match nothing. Rows with the same
    id form one document, which can match through any of its texts and reports the largest shingle count. Rows with
    a null id collapse into one row that is kept and has no component. Other columns are ignored; empty input
    gives empty output.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )
    with scratch_folder(docs.sparkSession) as scratch:
        sketches = (scratch / "sketches").write_table(_sketches(texts, similarity))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicates = _find_identical_shingle_sets(valid_sketches, scratch)
        unique_sketches = valid_sketches.join(
            broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
        )
        forest_tile_size = min(tile_size, SMALL_TILE_SIZE)
        members = _build_lsh_buckets(unique_sketches, forest_tile_size, scratch)
        candidates = _build_candidates(texts, members, similarity, scratch)
        graph = IncrementalGraph(
            duplicates.select("first_id", "doc_id"), scratch / "graph"
        )

        likely_pairs = _likely_pairs(members, candidates, similarity, forest_tile_size)
        primary_pairs, fallback_pairs = _split_primary_and_fallback_pairs(
            likely_pairs, scratch / "proposals"
        )
        graph.add(_confirm(primary_pairs, candidates, similarity))
        fallback_pairs = (scratch / "spares").write_table(
            _filter_cross_component_pairs(fallback_pairs, graph.components())
        )
        graph.add(_confirm(fallback_pairs, candidates, similarity))

        unresolved = _find_unresolved_members(
            _with_components(members, broadcast_if_small(graph.components())),
            scratch / "unsettled",
        )
        unresolved = _prune_large_buckets(
            unresolved, candidates, similarity, tile_size, scratch
        )
        remaining_pairs = materialize(
            _remaining_pairs(unresolved, candidates, similarity, tile_size)
        )
        graph.add(_confirm(remaining_pairs, candidates, similarity))

        shingle_counts = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = _with_components(shingle_counts, graph.components())
        return materialize(
            groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, with all their columns, of the documents that ``find_near_duplicate_groups`` keeps."""
    groups = find_near_duplicate_groups(docs, similarity, id_column, text_column)
    return exclude_ids(docs, groups.filter(~col("kept")), id_column)


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", SKETCHED_BYTES):
            shingle_sets = [
                shingle_hashes(text, similarity.shingle_words)
                for text in iter_utf8_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "buckets": list(band_keys(shingle_sets, similarity)),
                }
            )

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _find_identical_shingle_sets(sketches: DataFrame, scratch: Folder) -> DataFrame:
    """Find documents with the same shingle set as an earlier one, ``first_id``. They can skip the candidate search."""
    digest_stats = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    duplicate_digests = (scratch / "repeated-sets").write_table(
        digest_stats.filter("size > 1")
    )
    duplicates = salted_join(
        sketches.select("digest", "doc_id"), duplicate_digests, ["digest"], ["doc_id"]
    )
    return (scratch / "copies").write_table(
        duplicates.filter("doc_id != first_id").drop("size")
    )


def _build_lsh_buckets(
    sketches: DataFrame, tile_size: int, scratch: Folder
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``size`` for buckets with more than one member.

    Buckets with identical members are deduplicated unless they span several tiles, where each tiling is needed.
    """
    entries = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("first_id"),
            F.sum(xxhash64("doc_id").cast("decimal(20)")).alias("checksum"),
        )
        .filter("size > 1")
        .groupBy(
            "size",
            "first_id",
            "checksum",
            when(col("size") > tile_size, col("bucket")).alias("cut"),
        )
        .agg(F.min("bucket").alias("bucket"))
    )
    buckets = (scratch / "buckets").write_table(buckets.select("bucket", "size"))
    return (scratch / "members").write_table(
        salted_join(entries, buckets, ["bucket"], ["doc_id"])
    )


def _build_candidates(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Return the text, shingle count and bitmap of each document that shares a bucket."""

    def add_shingle_features(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            shingle_sets = [
                shingle_hashes(text, similarity.shingle_words)
                for text in iter_utf8_bytes(batch["text"])
            ]
            batch = batch.append_column(
                "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
            )
            yield batch.append_column(
                "bitmap", pa.array(map(parity_bitmap, shingle_sets), pa.binary())
            )

    candidate_ids = (scratch / "candidate-ids").write_table(
        members.select("doc_id").distinct()
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    ).distinct()
    candidates = candidate_texts.mapInArrow(
        add_shingle_features, "doc_id long, text string, n_shingles long, bitmap binary"
    )
    return (scratch / "candidates").write_table(
        candidates.filter("n_shingles > 0"), compression="zstd"
    )


def _assign_tiles(count: Column, tile_size: Column | int) -> tuple[Column, Column]:
    """Return the number of tiles needed for ``count`` bucket members, and the current member's tile index."""
    num_tiles = ceil(count / tile_size)
    return num_tiles, pmod(xxhash64("bucket", "doc_id"), num_tiles)


def _likely_pairs(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    def build_spanning_forest(
        _: list[dict], bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        best_bound = np.zeros(len(bounds))
        parent = np.zeros(len(bounds), int)
        for _ in bounds:
            node = best_bound.argmax()
            if best_bound[node] > 0:
                yield parent[node], node
            best_bound[node] = -1
            is_closer = (bounds[node] > best_bound) & (best_bound >= 0)
            best_bound[is_closer], parent[is_closer] = bounds[node, is_closer], node

    _, tile = _assign_tiles(col("size"), tile_size)
    tiled_members = members.select("bucket", "doc_id", tile.alias("tile"))
    return _generate_candidate_pairs(
        tiled_members, candidates, similarity, build_spanning_forest
    )


def _split_primary_and_fallback_pairs(
    pairs: DataFrame, folder: Folder
) -> tuple[DataFrame, DataFrame]:
    """Sample up to ``FIRST_CHOICES`` of each document's pairs with earlier ones as primary; the rest are fallbacks.

    Choosing the most similar pairs instead would produce disconnected clusters.
    """
    random_order = Window.partitionBy("right").orderBy(
        xxhash64("left", "right"), "left"
    )
    flagged_pairs = folder.write_table(
        pairs.withColumn("spare", row_number().over(random_order) > FIRST_CHOICES)
    )
    return flagged_pairs.filter("NOT spare").drop("spare"), flagged_pairs.filter(
        "spare"
    ).drop("spare")


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the pairs whose documents are in different components. Edges within a component are redundant."""
    components = broadcast_if_small(components)
    for side in ("left", "right"):
        pairs = pairs.join(components.toDF(side, f"{side}_component"), side, "left")
    is_cross_component = coalesce("left_component", "left") != coalesce(
        "right_component", "right"
    )
    return pairs.filter(is_cross_component).select("left", "right")


def _find_unresolved_members(members: DataFrame, folder: Folder) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``size`` and ``largest`` component."""
    buckets = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component_id")).alias("largest"),
        )
        .filter("largest.count < size")
    )
    buckets = (folder / "buckets").write_table(buckets)
    return (folder / "members").write_table(
        salted_join(members.select(*MEMBER), buckets, ["bucket"], ["doc_id"])
    )


def _prune_large_buckets(
    unsettled: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
    scratch: Folder,
) -> DataFrame:
    """Remove members of large buckets that provably cannot match another component in the same bucket.

    Only shingles that occur in several components can contribute to such a match. A document with too few of them
    can match nothing, or only documents smaller than any in its bucket. Counting them takes linear time and
    shrinks the large buckets caused by boilerplate, which would take quadratic time to search.
    """
    is_large = col("size") > tile_size
    if (large_buckets := unsettled.filter(is_large)).isEmpty():
        return unsettled

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingle_hashes(text, similarity.shingle_words).view(np.int64)
                for text in iter_utf8_bytes(texts)
            ]
        )

    texts = (
        large_buckets.select("doc_id", "component_id")
        .distinct()
        .join(candidates, "doc_id")
    )
    occurrences = texts.select(
        "doc_id",
        "component_id",
        "n_shingles",
        explode(hash_shingles("text")).alias("shingle"),
    )
    spans_components = (F.min("component_id") < F.max("component_id")).alias("common")
    common_shingles = (
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("size"), spans_components)
        .filter("common")
    )
    max_match_size = col("count") * (
        100 + similarity.percent
    ) / similarity.percent - col("n_shingles")
    eligible = (scratch / "hopeful").write_table(
        salted_join(
            occurrences,
            (scratch / "common-shingles").write_table(common_shingles),
            ["shingle"],
            ["doc_id"],
        )
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(similarity.is_met(col("count"), col("n_shingles")))
        .select("doc_id", "n_shingles", max_match_size.alias("largest_partner"))
        .join(large_buckets.select(*MEMBER), "doc_id")
    )
    bucket_stats = eligible.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"), F.count("*").alias("size")
    )
    retained = salted_join(
        eligible,
        (scratch / "smallest").write_table(bucket_stats),
        ["bucket"],
        ["doc_id"],
    )
    retained = retained.filter("largest_partner >= smallest").select(*MEMBER)
    return _find_unresolved_members(
        retained.union(unsettled.filter(~is_large).select(*MEMBER)), scratch / "thinned"
    )


def _remaining_pairs(
    unsettled: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Generate all cross-component candidate pairs by tiling each bucket as a grid.

    Rows hold the minority members (those outside the largest component), and columns hold all members. A small
    minority is cheap to replicate, so narrower columns are used to spread the bucket over more tasks.
    """

    def select_cross_component_pairs(
        tile: list[dict], bounds: np.ndarray
    ) -> np.ndarray:
        in_row, in_column, component = (
            np.array([member[name] for member in tile])
            for name in ("in_row", "in_column", "component_id")
        )
        return np.argwhere(
            (bounds > 0)
            & in_row[:, None]
            & in_column
            & (component[:, None] != component)
        )

    minority_count = col("size") - col("largest.count")
    num_rows, row = _assign_tiles(minority_count, tile_size)
    num_columns, column = _assign_tiles(
        col("size"),
        least(greatest(minority_count, lit(SMALL_TILE_SIZE)), lit(tile_size)),
    )
    is_minority = col("component_id") != col("largest.component_id")
    row_tiles = when(
        is_minority, sequence(row * num_columns, (row + 1) * num_columns - 1)
    ).otherwise(array())
    column_tiles = sequence(column, column + (num_rows - 1) * num_columns, num_columns)
    tiled_members = unsettled.withColumn(
        "tile", explode(array_union(row_tiles, column_tiles))
    ).select(
        "bucket",
        "doc_id",
        "tile",
        "component_id",
        (
            is_minority
            & col("tile").between(row * num_columns, (row + 1) * num_columns - 1)
        ).alias("in_row"),
        (col("tile") % num_columns == column).alias("in_column"),
    )
    return _generate_candidate_pairs(
        tiled_members, candidates, similarity, select_cross_component_pairs
    )


def _generate_candidate_pairs(
    tiled_members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    select_pairs: PairSelector,
) -> DataFrame:
    """Return the distinct pairs chosen by ``select_pairs`` from each tile's members and their similarity bounds."""

    def to_record_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
        endpoints = np.array(list(pairs), np.int64).reshape(-1, 2)
        return pa.record_batch(
            {"left": endpoints.min(axis=1), "right": endpoints.max(axis=1)}
        )

    def search_tiles(batches: Batches) -> Batches:
        members = (
            member
            for batch in split_batches(batches, "bitmap")
            for member in batch.to_pylist()
        )
        pairs = set()
        for _, tile in groupby(
            members, key=lambda member: (member["bucket"], member["tile"])
        ):
            tile = list(tile)
            shingle_counts = np.array([member["n_shingles"] for member in tile])
            bounds = similarity_bounds(
                shingle_counts, [member["bitmap"] for member in tile], similarity
            )
            pairs.update(
                (tile[i]["doc_id"], tile[j]["doc_id"])
                for i, j in select_pairs(tile, bounds)
            )
            if len(pairs) >= PAIRS_PER_BATCH:
                yield to_record_batch(pairs)
                pairs = set()
        yield to_record_batch(pairs)

    return (
        tiled_members.join(candidates.drop("text"), "doc_id")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "n_shingles", "doc_id")
        .mapInArrow(search_tiles, "left long, right long")
        .filter("left != right")
        .distinct()
    )


def _confirm(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the persisted pairs whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""
    if pairs.isEmpty():
        return pairs

    def verify_pairs(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=2)(
            partial(shingles, width=similarity.shingle_words)
        )

        def is_similar(left: bytes, right: bytes) -> bool:
            left_shingles = get_shingles(left)
            right_shingles = get_shingles(right)
            intersection_size = len(left_shingles & right_shingles)
            return similarity.is_met(
                intersection_size,
                len(left_shingles) + len(right_shingles) - intersection_size,
            )

        for batch in batches:
            mask = pa.array(
                map(
                    is_similar,
                    iter_utf8_bytes(batch["left_text"]),
                    iter_utf8_bytes(batch["right_text"]),
                ),
                pa.bool_(),
            )
            yield batch.select(["left", "right"]).filter(mask)

    doc_ids = pairs.select(explode(array("left", "right")).alias("doc_id"))
    texts = candidates.select("doc_id", "text").join(
        broadcast_if_small(doc_ids), "doc_id", "left_semi"
    )
    for side in ("right", "left"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    return pairs.mapInArrow(verify_pairs, "left long, right long")
