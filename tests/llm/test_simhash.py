import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from reviewlens.llm.simhash import (
    count_fingerprint_matches,
    find_near_fingerprint_pairs,
    simhash,
    build_table_masks,
)
from reviewlens.sources.small_tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    reference_words,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_simhash(text):
    counts = Counter(reference_words((text or "").lower()))
    weights = {
        xxhash.xxh64_intdigest(word.encode(), 42): min(count, 3)
        for word, count in counts.items()
    }
    votes = (
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weights.items()
        )
        for bit in range(64)
    )
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


@pytest.fixture(scope="module")
def fingerprints():
    """Return fingerprints clustered around a few centres, plus duplicate rows, a null ID and a null fingerprint."""
    rng = random.Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    )
    rows = [
        (doc_id, to_signed_int64(rng.choice(centres) ^ mask))
        for doc_id, mask in enumerate(flip_masks)
    ]
    return [*rows, *rows[:3], (None, 0), (999, None)]


def test_simhash_matches_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(length, length) for length in (126, 127, 128, 254, 70_000)),
    ]
    result_df = (
        documents(spark, texts).repartition(2).select("doc_id", simhash(col("text")))
    )
    assert dict(result_df.collect()) == dict(enumerate(map(plain_simhash, texts)))
    assert not uses_python_udf(result_df)


def test_hamming_distance_is_small_for_minor_edits_and_large_for_unrelated_text(spark):
    texts = [
        generate_text(1, 2000),
        mutate_text(generate_text(1, 2000), 5, seed=1),
        generate_text(2, 2000),
    ]
    original, edited, unrelated = (
        row[0] for row in documents(spark, texts).select(simhash(col("text"))).collect()
    )
    assert distance(original, edited) <= 3 < 10 < distance(original, unrelated)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7)])
def test_finds_each_pair_within_radius_exactly_once(
    spark, fingerprints, radius, blocks
):
    fingerprints_df = with_conflicting_columns(
        create_local_dataframe(spark, fingerprints, SCHEMA)
    )
    values = sorted({value for _, value in fingerprints} - {None})
    expected = [
        (*pair, distance(*pair))
        for pair in combinations(values, 2)
        if distance(*pair) <= radius
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_fingerprint_pairs(
                    fingerprints_df, radius, blocks, tile_size=7
                ).collect(),
            )
        )
        == expected
    )


def test_match_counts_include_all_other_rows_within_radius(spark, fingerprints):
    def build_expected_row(doc_id, fingerprint):
        if fingerprint is None:
            return doc_id, None, None, 0
        matches = [
            row
            for row in fingerprints
            if row[1] is not None and distance(fingerprint, row[1]) <= 3
        ]
        return (
            doc_id,
            fingerprint,
            min(
                match_id
                for match_id, value in matches
                if value == fingerprint and match_id is not None
            ),
            len(matches) - 1,
        )

    match_counts_df = count_fingerprint_matches(
        with_conflicting_columns(create_local_dataframe(spark, fingerprints, SCHEMA)),
        tile_size=7,
    )
    assert Counter(map(tuple, match_counts_df.collect())) == Counter(
        build_expected_row(*row) for row in fingerprints
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert (
        count_fingerprint_matches(create_local_dataframe(spark, [], SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError):
        build_table_masks(radius=3, blocks=3)
