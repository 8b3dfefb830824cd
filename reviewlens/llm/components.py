"""Connected components via union-find on bounded edge partitions, with graph contraction between levels."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from reviewlens.llm.batches import random_draw
from reviewlens.llm.joins import salted_join
from reviewlens.sources.storage import Folder

EDGES_PER_TASK = 500_000


class IncrementalGraph:
    """An incrementally built graph persisted in ``scratch``. Components are recomputed only after edges are added."""

    def __init__(self, persisted_edges: DataFrame, scratch: Folder):
        self._links = persisted_edges.toDF("left", "right")
        self._folders = (scratch / f"step-{step}" for step in count())
        self._components = None

    def add(self, edges: DataFrame) -> None:
        persisted_edges = next(self._folders).write_table(edges)
        if not persisted_edges.isEmpty():
            self._links, self._components = (
                self._links.unionByName(persisted_edges),
                None,
            )

    def components(self) -> DataFrame:
        """Return the persisted ``connected_components`` of all edges added so far."""
        if self._components is None:
            self._components = next(self._folders).write_table(
                connected_components(self._links, next(self._folders))
            )
        return self._components


def connected_components(
    edges: DataFrame, scratch: Folder, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each node of a persisted edge list.

    Edges are hash-partitioned on both endpoints, ``left`` and ``right``, so neither a high-degree node nor a
    huge component lands in a single task. Each task runs union-find on its partition, and the edges between the
    resulting sets form a smaller graph for the next level. Roots are chosen at random, which shrinks even a
    chain of ascending ids by a constant factor per level. The result reads from tables in ``scratch``.
    """
    roots = _find_component_roots(edges, scratch, links_per_task, level=0)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component_id"), F.count("*").alias("size")
    )
    labelled = salted_join(
        roots, (scratch / "groups").write_table(components), ["leader"], ["node"]
    )
    return labelled.select(col("node").alias("doc_id"), "component_id")


def union_find(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node connected to each of the nodes ``0 .. num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while (roots_differ := parent[left] != parent[right]).any():
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_component_roots(
    edges: DataFrame, scratch: Folder, links_per_task: int, level: int
) -> DataFrame:
    """Map each ``node`` to the root (``leader``) that uniquely identifies its component."""

    def find_local_roots(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["left"].to_numpy(), partition["right"].to_numpy()]
        )
        priorities, first_index, inverse_index = np.unique(
            random_draw(endpoints, level).view(np.int64), True, True
        )
        nodes = endpoints[first_index]
        root_index = union_find(*np.split(inverse_index, 2), len(priorities))
        return pa.table(
            {"node": nodes, "leader": nodes[root_index], "lot": priorities[root_index]}
        )

    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    roots = (scratch / f"leaders-{level}").write_table(
        edges.withColumn("share", pmod(xxhash64("left", "right"), lit(num_partitions)))
        .groupBy("share")
        .applyInArrow(find_local_roots, "node long, leader long, lot long")
        .groupBy("node")
        .agg(min_by("leader", "lot").alias("leader"))
    )
    if num_partitions == 1:
        return roots

    for side in ("left", "right"):
        edges = _relabel(edges, side, roots, scratch / f"{side}-{level}")
    contracted_edges = edges.filter("left != right").select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    contracted_edges = (scratch / f"links-{level}").write_table(
        contracted_edges.distinct()
    )
    next_roots = _find_component_roots(
        contracted_edges, scratch, links_per_task, level + 1
    )
    return (scratch / f"final-{level}").write_table(
        _relabel(roots, "leader", next_roots, scratch / f"above-{level}")
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame, folder: Folder) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    node_counts = df.groupBy(column).agg(F.count("*").alias("size"))
    replacements = folder.write_table(
        node_counts.join(roots.toDF(column, "replacement"), column)
    )
    joined = salted_join(df, replacements, [column], df.columns, "left")
    return joined.withColumn(column, coalesce("replacement", column)).select(
        *df.columns
    )
