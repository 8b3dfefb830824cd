"""Document quality filtering: two fixed thresholds, then robust outlier detection within each peer group.

Only built-in expressions are used. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reviewlens.functions.arrays import bind
from reviewlens.llm.joins import broadcast_if_small, exclude_ids
from reviewlens.llm.robust_covariance import MinimumCovarianceDeterminant
from reviewlens.llm.words import WORD_PATTERN, null_to_empty, words
from reviewlens.sources.storage import materialize, scratch_folder

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_punctuation")

# Maps each feature expression to its minimum standard deviation; smaller differences are treated as noise.
# The log and square-root transforms make the ratios approximately normal.
FEATURES = {
    "ln(word_chars / n_words)": 0.10,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_punctuation / word_chars)": 0.06,
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings.

    ``coverage`` is the fraction of normally distributed documents that would pass, and ``support`` is the
    fraction of a group that must be inliers. Groups with fewer than ``min_peers`` documents are too small to fit.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    coverage: float = 0.9999
    support: float = 0.5
    min_peers: int = 30

    def __post_init__(self):
        if min(self.min_words, self.min_peers) < 1 or not 0 < self.coverage < 1:
            raise ValueError(f"{self} is out of range")


def compute_text_stats(text: Column) -> Column:
    """Return a struct of the ``COUNTS`` for the full text. All counts are 0 for null text.

    ``n_lines`` counts the lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by repeated 5-grams, including their first occurrence.
    """
    text = null_to_empty(text)

    def build_stats(tokens: Column, lines: Column) -> Column:
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(tokens),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
            regexp_count(text, lit(r"\p{P}")),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNTS, values, strict=True)
            )
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        words(text),
        lambda tokens: bind(lines_with_words, lambda lines: build_stats(tokens, lines)),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    peer_columns: Sequence[str] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``distance`` and ``kept`` for each input row.

    A text fails the base checks if it is too short (including null or empty) or too repetitive. Every other
    text gets its Mahalanobis ``distance`` from the robust estimate for its peer group. Groups are defined by
    ``peer_columns``, with null treated as a regular value.

    If a group is too small, grouping columns are dropped from right to left: a rare source falls back to its
    language, and a rare language to the whole corpus. If the corpus is also too small, the distance is null
    and the text is kept. Length alone never makes a text an outlier.

    Duplicate rows are counted separately and get the same result; ids are only passed through. Other columns
    are ignored; empty input produces empty output.
    """
    peer_values = [col(name).cast("string") for name in peer_columns]
    pool_keys = [
        xxhash64(to_json(array(lit(""), *peer_values[:depth])))
        for depth in range(len(peer_values), -1, -1)
    ]
    fails_base_checks = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    doc_stats = materialize(
        docs.select(
            col(id_column).alias("doc_id"),
            array(*pool_keys).alias("pools"),
            compute_text_stats(col(text_column)).alias("counts"),
        )
        .select("doc_id", "pools", "counts.*")
        .withColumn("base_failed", fails_base_checks)
        .withColumn("point", when(~col("base_failed"), array(*map(expr, FEATURES))))
    )

    eligible_docs = doc_stats.filter(~col("base_failed"))
    pool_by_group = materialize(_select_peer_pools(eligible_docs, rules.min_peers))
    estimator = MinimumCovarianceDeterminant(tuple(FEATURES.values()), rules.support)
    with scratch_folder(docs.sparkSession) as scratch:
        points = eligible_docs.select(explode("pools").alias("pool"), "point")
        estimates = estimator.fit(
            scratch.write_table(
                points.join(broadcast_if_small(pool_by_group), "pool", "left_semi")
            )
        )

    pooled_docs = doc_stats.withColumn("group", col("pools")[0]).join(
        broadcast_if_small(pool_by_group), "group", "left"
    )
    scored_docs = estimator.attach(pooled_docs, estimates, "left").withColumn(
        "squared", estimator.squared_distance()
    )
    is_inlier = coalesce(col("squared") <= estimator.cutoff(rules.coverage), lit(True))
    is_kept = ~col("base_failed") & is_inlier
    return scored_docs.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        sqrt("squared").alias("distance"),
        is_kept.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    peer_columns: Sequence[str] = ("lang", "source"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop every row whose id is rejected at least once by ``evaluate_quality``.

    All columns are preserved, and rows with a null id are kept.
    """
    results = evaluate_quality(docs, rules, peer_columns, id_column, text_column)
    return exclude_ids(
        docs, materialize(results.filter(~col("kept")).select("doc_id")), id_column
    )


def _count_repeated_words(tokens: Column) -> Column:
    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(tokens[start + offset] for offset in range(WINDOW_WORDS)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, index - 1)["hash"],
                get(sorted_ngrams, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(WINDOW_WORDS)
            ),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            bind(bind(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )

    ngram_starts = sequence(lit(0), size(tokens) - WINDOW_WORDS)
    return when(size(tokens) <= WINDOW_WORDS, 0).otherwise(
        bind(transform(ngram_starts, hash_ngram), count_from_hashes)
    )


def _select_peer_pools(eligible_docs: DataFrame, min_peers: int) -> DataFrame:
    """Map each peer ``group`` to the most specific of its ``pools`` with at least ``min_peers`` documents."""
    group_counts = eligible_docs.groupBy("pools").count()
    candidates = group_counts.select(
        col("pools")[0].alias("group"),
        "count",
        posexplode("pools").alias("breadth", "pool"),
    )
    eligible_pools = (
        candidates.groupBy("pool")
        .agg(F.sum("count").alias("peers"))
        .filter(col("peers") >= min_peers)
    )
    return (
        candidates.join(materialize(eligible_pools), "pool")
        .groupBy("group")
        .agg(min_by("pool", "breadth").alias("pool"))
    )
