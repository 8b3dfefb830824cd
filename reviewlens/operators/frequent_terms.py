"""Approximate top-k terms per group, using sketches whose size is independent of the vocabulary size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from reviewlens.sources.small_tables import broadcast_if_small
from reviewlens.sources.storage import materialize

# At this sketch size, the count error is at most 1/37,000 of the group's total occurrences.
TRACKED_TERMS = 98_304
PADDING_TERMS_PER_RANK = 4


def estimate_frequent_terms(
    df: DataFrame,
    keys: Sequence[str],
    terms: Column,
    top_n: int,
    max_tracked: int = TRACKED_TERMS,
) -> DataFrame:
    """Return the ``top_n`` terms per group with ``rank``, ``estimated_count`` and the exact ``total_occurrences``.

    A sketch only reports terms whose counts exceed its error bound. If a near-uniform group has too few of them,
    all remaining counts are below twice that bound, so the result is padded with arbitrary terms at count 1.
    """
    occurrences = df.select(*keys, explode(terms).alias("term"))
    top_terms = call_function("approx_top_k", col("term"), lit(top_n), lit(max_tracked))
    sketches = materialize(
        occurrences.groupBy(*keys).agg(
            top_terms.alias("leaders"), count("*").alias("total_occurrences")
        )
    )
    group_cols = [*keys, "total_occurrences"]
    frequent_terms = sketches.select(
        *group_cols, inline("leaders").alias("term", "estimated_count")
    )
    padding_terms = (
        occurrences.join(
            broadcast_if_small(
                sketches.filter(size("leaders") < top_n).select(*group_cols)
            ),
            list(keys),
        )
        .groupBy(
            *group_cols, pmod(xxhash64("term"), lit(PADDING_TERMS_PER_RANK * top_n))
        )
        .agg(F.min("term").alias("term"))
        .select(*group_cols, "term", lit(1).alias("estimated_count"))
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("estimated_count"), "term")
    return (
        frequent_terms.unionByName(padding_terms)
        .groupBy(*group_cols, "term")
        .agg(F.max("estimated_count").alias("estimated_count"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select(*keys, "rank", "term", "estimated_count", "total_occurrences")
    )
