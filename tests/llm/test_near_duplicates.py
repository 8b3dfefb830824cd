import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, sequence

from reviewlens.llm import joins, near_duplicates
from reviewlens.llm.batches import random_draw
from reviewlens.llm.components import connected_components
from reviewlens.llm.jobs import near_duplicate_documents
from reviewlens.llm.jobs_sql import NEAR_DUPLICATE_DOCUMENTS
from reviewlens.llm.joins import salted_join
from reviewlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reviewlens.llm.shingle_sketches import (
    SimilarityConfig,
    parity_bitmap,
    similarity_bounds,
    superminhash,
)
from reviewlens.sources.small_tables import create_local_dataframe
from reviewlens.sources.storage import scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    reference_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows, run_duckdb_query


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_groups(texts, config):
    def build_shingles(text):
        words = reference_words(
            "".join(char.lower() if char.isascii() else char for char in text or "")
        )
        starts = range(max(len(words) - config.shingle_words + 1, bool(words)))
        return {
            " ".join(words[start : start + config.shingle_words]) for start in starts
        }

    shingle_sets = list(map(build_shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in range(len(texts))
    ]


def counting(step, counts, condition="true"):
    """Wrap ``step`` to record in ``counts`` how many input rows match ``condition`` on each call."""
    return lambda df, *args: counts.append(df.filter(condition).count()) or step(
        df, *args
    )


def generate_hashes(start, stop):
    return random_draw(np.arange(start, stop), 7)


def test_early_stopping_signature_matches_full_shuffle():
    hash_sets = [
        generate_hashes(0, 1),
        generate_hashes(0, 5),
        generate_hashes(0, 0),
        generate_hashes(3, 400),
    ]
    signature_size = 24
    for hashes, signature in zip(hash_sets, superminhash(hash_sets, signature_size)):
        expected = [2**64 - 1] * signature_size
        for element in hashes:
            slots = list(range(signature_size))
            for rank in range(signature_size):
                high, low = divmod(
                    int(random_draw(np.array([element]), rank)[0]), 2**32
                )
                swap_index = rank + high * (signature_size - rank) // 2**32
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(expected[slots[rank]], rank * 2**32 + low)
        assert signature.tolist() == expected


def test_superminhash_is_unbiased_with_lower_variance_than_minhash():
    left, right = (
        superminhash(
            [
                generate_hashes(start, start + 30)
                for start in range(shift, 100_000, 100)
            ],
            128,
        )
        for shift in (0, 10)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 128)


def test_bitmap_filter_has_no_false_negatives():
    rng = random.Random(1)
    hash_sets = sorted(
        (generate_hashes(rng.randint(0, 30), rng.randint(100, 170)) for _ in range(60)),
        key=len,
    )
    bounds = similarity_bounds(
        np.array(list(map(len, hash_sets))),
        list(map(parity_bitmap, hash_sets)),
        SimilarityConfig(),
    )
    for (i, left), (j, right) in combinations(enumerate(hash_sets), 2):
        jaccard = len(np.intersect1d(left, right)) / len(np.union1d(left, right))
        assert (
            bounds[i, j] >= jaccard - 1e-6
            if jaccard >= 0.8
            else jaccard > 0.65 or bounds[i, j] == 0
        )


@pytest.mark.parametrize("first_pass", [True, False])
def test_groups_match_brute_force_reference(spark, monkeypatch, first_pass):
    """Disabling the first pass and broadcast joins forces the exhaustive pass and shuffle joins to find all groups."""
    if not first_pass:
        empty_pairs_df = create_local_dataframe(spark, [], "left long, right long")
        monkeypatch.setattr(near_duplicates, "_likely_pairs", lambda *_: empty_pairs_df)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    cluster = [
        mutate_text(generate_text(1, 200), seed % 7, seed) for seed in range(120)
    ]
    chain = [
        " ".join(reference_words(generate_text(2, 400))[start : start + 100])
        for start in range(0, 300, 6)
    ]
    boilerplate = [
        f"{generate_text(3, 60)} {generate_text(seed, 15)}" for seed in range(10, 50)
    ]
    # The first pair shares 17 of 20 shingles (exactly the threshold), the second 16 of 19 (just below it).
    boundary_cases = [
        " ".join(f"{letter}{i}" for i in range(length))
        for letter, length in zip("aabb", (22, 19, 21, 18))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *cluster,
        *chain,
        *boilerplate,
        *boundary_cases,
        "É",
        "é",
        generate_text(4, 30_000),
        generate_text(4, 29_000),
    ]
    random.Random(1).shuffle(texts)
    config = SimilarityConfig(shingle_words=3, percent=85)
    groups_df = find_near_duplicate_groups(documents(spark, texts), config, tile_size=8)
    assert sorted(map(tuple, groups_df.collect())) == reference_duplicate_groups(
        texts, config
    )


def test_large_near_duplicate_and_boilerplate_clusters_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    candidate_counts, exhaustive_counts = [], []
    confirm = near_duplicates._confirm
    remaining_pairs = near_duplicates._remaining_pairs
    monkeypatch.setattr(
        near_duplicates, "_confirm", counting(confirm, candidate_counts)
    )
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_pairs",
        counting(remaining_pairs, exhaustive_counts, "size > 64"),
    )
    texts = [mutate_text(generate_text(1), 1, seed) for seed in range(1000)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(seed, 30)}"
        for seed in range(1000, 2000)
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), tile_size=64
    ).select("doc_id", "component_id")
    assert dict(groups_df.collect()) == {
        doc_id: 0 if doc_id < 1000 else doc_id for doc_id in range(2000)
    }
    assert sum(candidate_counts) < 5 * 1000
    assert exhaustive_counts == [0]


def test_fallback_candidates_connect_cluster_sharing_all_buckets(spark, monkeypatch):
    """With identical bands and no first-choice candidates, the group is still connected before the exhaustive pass."""
    exhaustive_counts = []
    build_sketches = near_duplicates._sketches
    same_buckets = sequence(lit(1), lit(8)).cast("array<long>")
    monkeypatch.setattr(
        near_duplicates,
        "_sketches",
        lambda *args: build_sketches(*args).withColumn("buckets", same_buckets),
    )
    monkeypatch.setattr(near_duplicates, "FIRST_CHOICES", 0)
    monkeypatch.setattr(
        near_duplicates,
        "_remaining_pairs",
        counting(near_duplicates._remaining_pairs, exhaustive_counts),
    )
    groups_df = find_near_duplicate_groups(
        documents(
            spark, [mutate_text(generate_text(1), 1, seed) for seed in range(100)]
        ),
        tile_size=16,
    )
    assert [row.component_id for row in groups_df.collect()] == [0] * 100
    assert exhaustive_counts == [0]


def test_handles_duplicate_and_null_ids(spark):
    retained_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(1)),
        (5, None, None, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *retained_rows,
                (2, mutate_text(generate_text(1), 1, 0)),
                (3, generate_text(2)),
                (3, generate_text(2)),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        1,
        5,
        6,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(spark):
    edges = (
        [(node, node + 1) for node in range(-150, 150)]
        + [(2000, node) for node in range(1000, 1200)]
        + [(7000, 7001)]
    )
    with scratch_folder(spark) as scratch:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "left long, right long"),
            scratch,
            links_per_task=100,
        )
        assert dict(components_df.collect()) == reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )


def test_salted_join_on_skewed_key_does_not_drop_or_duplicate_rows(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id % 3) AS key")
    groups_df = create_local_dataframe(
        spark, [(0, 2333), (1, 333)], "key long, size long"
    )
    joined_df = salted_join(
        skewed_df, groups_df, ["key"], ["id"], "left", rows_per_salt=100
    )
    assert dict(joined_df.groupBy("size").count().collect()) == {
        2333: 2333,
        333: 333,
        None: 334,
    }


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, NEAR_DUPLICATE_DOCUMENTS)
    assert_same_rows(
        collect_rows(near_duplicate_documents(spark, sample_dir)), expected
    )
