"""SimHash fingerprints and exact Hamming radius search, using only built-in expressions.

See Charikar (2002) for the fingerprint and Manku, Jain and Das Sarma (2007) for the permuted tables.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reviewlens.functions.arrays import bind
from reviewlens.llm.joins import salted_join
from reviewlens.llm.words import words
from reviewlens.sources.storage import materialize

FINGERPRINT_BITS = 64
MAX_TERM_WEIGHT = 3
HAMMING_RADIUS = 3
NUM_BLOCKS = 6
TILE_SIZE = 1024

# Pack eight one-byte counters into a long so one addition updates them all; a signed byte holds up to 127 votes.
LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
VOTES_PER_TALLY = 127


def simhash(text: Column, max_term_weight: int = MAX_TERM_WEIGHT) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, without a shuffle.

    Each bit is a weighted majority vote over the hashes of the lowercased words. A word's weight is its term
    frequency, capped at ``max_term_weight``: otherwise stop words would dominate, and all long texts in a
    language would get similar fingerprints. Ties resolve to 0, so null, empty and blank texts return 0.
    """

    def cap_term_frequency(hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda term, index: ~term.eqNullSafe(get(hashes, index - max_term_weight)),
        )

    hashes = sort_array(transform(words(lower(text)), lambda word: xxhash64(word)))
    return bind(bind(hashes, cap_term_frequency), _majority_bits)


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits between two fingerprints; about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def build_table_masks(radius: int, blocks: int) -> list[int]:
    """Return one signed 64-bit mask per permuted table, selecting that table's prefix bits.

    ``radius`` differing bits affect at most ``radius`` blocks, so fingerprints within the radius match
    under at least one mask.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"a radius of {radius} needs more blocks than that, and at most {FINGERPRINT_BITS}; got {blocks}"
        )
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << end) - (1 << start) for start, end in zip(boundaries, boundaries[1:])
    ]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    blocks: int = NUM_BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``left``, ``right`` and ``distance`` for each pair of distinct ``fingerprint`` values within the radius.

    Fingerprints are deduplicated first. Nulls and other columns are ignored.
    """
    fingerprint_counts = (
        fingerprints.select("fingerprint")
        .dropna()
        .groupBy("fingerprint")
        .agg(count("*").alias("size"))
    )
    neighbours = _find_neighbours(
        materialize(fingerprint_counts), radius, blocks, tile_size
    )
    pairs = neighbours.select(
        col("fingerprint").alias("left"),
        explode("neighbours.fingerprint").alias("right"),
    )
    return pairs.filter("left < right").withColumn(
        "distance", hamming_distance(col("left"), col("right"))
    )


def count_fingerprint_matches(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    blocks: int = NUM_BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``class_id`` and ``n_links`` for each row of a stored fingerprint table.

    Expects ``doc_id`` and ``fingerprint`` columns. ``class_id`` is the smallest id with the same fingerprint,
    and ``n_links`` counts the other rows within the radius, including duplicate rows and rows with a null id.
    A null fingerprint gets a null ``class_id`` and an ``n_links`` of 0. Other columns are ignored; empty
    input produces empty output.
    """
    doc_fingerprints = fingerprints.select("doc_id", "fingerprint")
    fingerprint_counts = materialize(
        doc_fingerprints.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("size"))
    )
    partial_count = aggregate(
        "neighbours.size", lit(0).cast("long"), lambda acc, size: acc + size
    )
    neighbour_counts = (
        _find_neighbours(fingerprint_counts, radius, blocks, tile_size)
        .groupBy("fingerprint")
        .agg(F.sum(partial_count).alias("nearby"))
    )
    summary = materialize(
        fingerprint_counts.join(neighbour_counts, "fingerprint", "left").fillna(
            0, ["nearby"]
        )
    )
    match_count = coalesce(col("size") - 1 + col("nearby"), lit(0))
    joined = salted_join(doc_fingerprints, summary, ["fingerprint"], ["doc_id"], "left")
    return joined.select(
        "doc_id", "fingerprint", "class_id", match_count.alias("n_links")
    )


def _majority_bits(votes: Column) -> Column:
    """Return the bitwise majority of the hashes in ``votes``: a bit is 1 if more than half of them have it set."""
    zero = lit(0).cast("long")

    def build_packed_counters(hashes: Column) -> Column:
        def count_bits_at_shift(shift: int) -> Column:
            return aggregate(
                hashes,
                zero,
                lambda acc, vote: acc
                + shiftright(vote, shift).bitwiseAND(LOWEST_BIT_OF_EACH_BYTE),
            )

        return array(*map(count_bits_at_shift, range(8)))

    def build_fingerprint(batch_counters: Column) -> Column:
        def append_bit(bits: Column, bit: Column) -> Column:
            def add_bit_count(acc: Column, counters: Column) -> Column:
                return acc + call_function(
                    "shiftright", counters[bit % 8], bit - bit % 8
                ).bitwiseAND(0xFF)

            has_majority = aggregate(batch_counters, zero, add_bit_count) * 2 > F.size(
                votes
            )
            return shiftleft(bits, 1).bitwiseOR(has_majority.cast("long"))

        return aggregate(sequence(lit(FINGERPRINT_BITS - 1), lit(0)), zero, append_bit)

    batch_starts = sequence(
        lit(1), greatest(F.size(votes), lit(1)), lit(VOTES_PER_TALLY)
    )
    return bind(
        transform(
            batch_starts,
            lambda start: bind(
                F.slice(votes, start, VOTES_PER_TALLY), build_packed_counters
            ),
        ),
        build_fingerprint,
    )


def _find_neighbours(
    fingerprint_counts: DataFrame, radius: int, blocks: int, tile_size: int
) -> DataFrame:
    """Return rows of a ``fingerprint`` and a partial list of its ``neighbours`` within the radius.

    Each neighbour appears exactly once across a fingerprint's rows. A bucket holds the fingerprints that
    share a prefix in one table. Buckets are split into tiles of bounded size and each member probes every
    tile, which spreads a skewed bucket across many tasks and avoids generating one row per pair.
    """
    masks = array(
        *(lit(mask).cast("long") for mask in build_table_masks(radius, blocks))
    )
    fingerprint = col("fingerprint")
    entries = fingerprint_counts.select(
        "fingerprint", col("size").alias("copies"), explode(masks).alias("mask")
    )
    entries = entries.withColumn(
        "bucket", xxhash64("mask", fingerprint.bitwiseAND(col("mask")))
    )
    candidate_buckets = materialize(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = materialize(
        salted_join(entries, candidate_buckets, ["bucket"], ["fingerprint"])
    )

    num_tiles = ceil(col("size") / tile_size)
    tiles = members.groupBy(
        "bucket", pmod(xxhash64(fingerprint), num_tiles).alias("tile")
    ).agg(
        collect_list(struct(fingerprint, col("copies").alias("size"))).alias("others")
    )
    probes = members.select(
        "bucket",
        "mask",
        fingerprint,
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
    )

    def is_first_match(candidate: Column) -> Column:
        diff_bits = fingerprint.bitwiseXOR(candidate["fingerprint"])
        first_matching_mask = get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return (
            (bit_count(diff_bits) <= radius)
            & (diff_bits != 0)
            & (first_matching_mask == col("mask"))
        )

    neighbours = F.filter("others", is_first_match).alias("neighbours")
    return probes.join(tiles, ["bucket", "tile"]).select(fingerprint, neighbours)
