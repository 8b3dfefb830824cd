"""Fit vocabularies and scalers on training reviews, processing all datasets in the same pass."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    log,
    lower,
    stddev_pop,
    struct,
    when,
)

from reviewlens.functions import text
from reviewlens.functions.behavior import BEHAVIOR_FEATURES, behaviors
from reviewlens.models.features import (
    BEHAVIOR,
    CHARS,
    TOP_WORDS,
    VOCABULARY_SIZES,
    WORDS,
    FeatureSpace,
    Scaler,
    Vocabulary,
    char_grams,
    split_tokens,
    extract_unigrams_and_bigrams,
)
from reviewlens.models.sparse import SparseRows, batch_rows_by_dataset
from reviewlens.operators.ranking import top_n_per_group
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import collect_small, create_local_dataframe

# Document frequency bounds for a term: minimum number and maximum percentage of reviews.
MIN_DOC_COUNT = 2
MAX_DOC_PERCENT = 95

TERM_COUNT_BATCH_SIZE = 10_000
NGRAM_COUNT_BATCH_SIZE = 2500


def count_terms(train: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute partial ``doc_count`` and ``total_count`` of unigrams and bigrams for ``fit_vocabulary``."""

    def extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        row_indices, occurrences = extract_unigrams_and_bigrams(
            *split_tokens(texts), stop_words
        )
        return row_indices, occurrences.dictionary_encode()

    return _count_by_batch(
        train,
        text.normalize_for_tokenization(col("review_text")),
        extract_terms,
        TERM_COUNT_BATCH_SIZE,
    )


def count_grams(train: DataFrame) -> DataFrame:
    """Compute the same partial counts as ``count_terms`` for character n-grams."""
    return _count_by_batch(
        train, text.words(lower("review_text")), char_grams, NGRAM_COUNT_BATCH_SIZE
    )


def _count_by_batch(
    train: DataFrame,
    words: Column,
    analyzer: Callable[[pa.Array], tuple[np.ndarray, pa.DictionaryArray]],
    batch_size: int,
) -> DataFrame:
    """Pre-aggregate ``analyzer`` terms over at most ``batch_size`` reviews at a time to avoid a row per occurrence."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dataset, dataset_indices in batch_rows_by_dataset(
                batch["dataset"], batch_size
            ):
                row_indices, terms = analyzer(batch["words"].take(dataset_indices))
                counts = SparseRows.counting(
                    row_indices,
                    terms.indices.to_numpy(),
                    len(dataset_indices),
                    len(terms.dictionary),
                )
                yield pa.record_batch(
                    {
                        "dataset": pa.repeat(dataset, counts.width),
                        "term": terms.dictionary,
                        "doc_count": np.bincount(counts.columns),
                        "total_count": np.bincount(terms.indices.to_numpy()),
                    }
                )

    schema = "dataset string, term string, doc_count bigint, total_count bigint"
    return train.select("dataset", words.alias("words")).mapInArrow(
        count_partition, schema
    )


def count_reviews(train: DataFrame) -> dict[str, int]:
    """Return the number of training reviews per dataset."""
    sizes = collect_small(train.groupBy("dataset").count(), "datasets")
    return {row["dataset"]: row["count"] for row in sizes.to_pylist()}


def fit_vocabulary(
    counts: DataFrame, train_sizes: Mapping[str, int], vocab_size: int
) -> DataFrame:
    """Return each dataset's ``vocab_size`` most frequent eligible terms, with counts, ``idf`` and ``rank``."""
    # Safe to broadcast: one row per dataset, already in memory and within the collect_small limit.
    dataset_sizes = create_local_dataframe(
        counts.sparkSession, train_sizes.items(), "dataset string, documents bigint"
    )
    eligible = (
        counts.groupBy("dataset", "term")
        .agg(
            F.sum("doc_count").alias("doc_count"),
            F.sum("total_count").alias("total_count"),
        )
        .filter(col("doc_count") >= MIN_DOC_COUNT)
        .join(broadcast(dataset_sizes), "dataset")
        .filter(100 * col("doc_count") <= MAX_DOC_PERCENT * col("documents"))
    )
    idf = log((1 + col("documents")) / (1 + col("doc_count"))) + 1
    top_terms = top_n_per_group(
        eligible,
        ["dataset"],
        [desc("total_count"), asc("term")],
        vocab_size,
        item="term",
    )
    return top_terms.select(
        "dataset", "term", "doc_count", "total_count", idf.alias("idf"), "rank"
    )


def fit_scaler(train: DataFrame) -> DataFrame:
    """Compute mean and population stddev per dataset and behavioral feature. Constant features get scale 1."""

    def aggregate_stats(name: str) -> Column:
        is_constant = F.min(name) == F.max(name)
        return struct(
            lit(name).alias("behavior"),
            count("*").alias("train_reviews"),
            when(is_constant, F.min(name)).otherwise(avg(name)).alias("mean"),
            when(is_constant, 1.0).otherwise(stddev_pop(name)).alias("scale"),
        )

    return (
        train.select("dataset", *behaviors(col("review_text")))
        .groupBy("dataset")
        .agg(array(*map(aggregate_stats, BEHAVIOR_FEATURES)).alias("statistics"))
        .select("dataset", inline("statistics"))
    )


def fit_feature_spaces(
    train: DataFrame,
    train_sizes: Mapping[str, int],
    stop_words: Sequence[str],
    blocks: Collection[str],
) -> dict[str, FeatureSpace]:
    """Fit the vocabularies and scaler required by ``blocks`` for each dataset in ``train_sizes``."""
    train = train.filter(col("dataset").isin(list(train_sizes)))

    def fit_vocabularies(
        block_group: Sequence[str], count_fn: Callable[[DataFrame], DataFrame]
    ) -> dict[str, pa.Table]:
        """Fit once for all blocks in the group, since each smaller vocabulary is a prefix of the largest."""
        sizes = {
            block: VOCABULARY_SIZES[block] for block in block_group if block in blocks
        }
        if not sizes:
            return {}
        max_size = max(sizes.values())
        vocabulary = collect_small(
            fit_vocabulary(count_fn(train), train_sizes, max_size),
            "terms",
            max_size * len(train_sizes),
        )
        return {
            block: vocabulary.filter(pc.field("rank") <= size)
            for block, size in sizes.items()
        }

    word_terms, char_terms, statistics = run_concurrently(
        train.sparkSession,
        [
            lambda: fit_vocabularies(
                [WORDS, TOP_WORDS], partial(count_terms, stop_words=stop_words)
            ),
            lambda: fit_vocabularies([CHARS], count_grams),
            lambda: (
                collect_small(fit_scaler(train), "scaler rows")
                if BEHAVIOR in blocks
                else None
            ),
        ],
    )

    def build_feature_space(dataset: str) -> FeatureSpace:
        in_dataset = pc.field("dataset") == dataset
        vocabularies = {
            block: Vocabulary.from_table(terms.filter(in_dataset))
            for block, terms in (word_terms | char_terms).items()
        }
        return FeatureSpace(
            stop_words,
            vocabularies,
            _build_scaler(statistics.filter(in_dataset)) if statistics else None,
        )

    return {dataset: build_feature_space(dataset) for dataset in train_sizes}


def _build_scaler(statistics: pa.Table) -> Scaler:
    return Scaler.by_name(
        *(statistics[name].to_pylist() for name in ("behavior", "mean", "scale"))
    )
