"""Training feature vectors, computed once and shared across classifiers."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reviewlens.models.features import FeatureSpace
from reviewlens.operators.split import (
    NUM_FOLDS,
    STRATUM_KEY,
    get_holdout_rows,
    is_labelled,
    compute_split_sizes,
    stratify,
    get_train_rows,
)
from reviewlens.operators.vectors import build_feature_vectors
from reviewlens.session import run_concurrently
from reviewlens.sources.small_tables import collect_small
from reviewlens.sources.storage import scratch_folder

MIN_REVIEWS_PER_LABEL = 5


@dataclass(frozen=True)
class Corpus:
    """Train/test split of the datasets with at least ``MIN_REVIEWS_PER_LABEL`` reviews of each label.

    ``rows`` includes a ``seed`` column for per-row random sampling. ``train_counts`` holds each
    dataset's training review counts by fold and label.
    """

    rows: DataFrame
    train_counts: Mapping[str, np.ndarray]

    @classmethod
    def from_reviews(
        cls, reviews: DataFrame, key: Sequence[str] = ("review_id",)
    ) -> "Corpus":
        """Build a stratified split. Fold sizes are derived from stratum counts, which are cheaper to compute."""
        strata = reviews.filter(is_labelled()).groupBy(*STRATUM_KEY).count()
        tasks = [
            partial(stratify, reviews, key),
            partial(collect_small, strata, "strata"),
        ]
        split_df, stratum_counts = run_concurrently(reviews.sparkSession, tasks)
        counts = defaultdict(lambda: np.zeros((NUM_FOLDS + 1, 2), int))
        for stratum in stratum_counts.to_pylist():
            counts[stratum["dataset"]][:, stratum["label"]] = compute_split_sizes(
                stratum["count"]
            )
        return cls._of_usable(
            split_df.withColumn("seed", xxhash64(col(key[0]).cast("string"))), counts
        )

    @classmethod
    def from_split(cls, split_df: DataFrame) -> "Corpus":
        counts = defaultdict(lambda: np.zeros((NUM_FOLDS + 1, 2), int))
        for row in collect_small(
            split_df.groupBy("dataset", "fold", "label").count(), "strata"
        ).to_pylist():
            counts[row["dataset"]][
                NUM_FOLDS if row["fold"] is None else row["fold"], row["label"]
            ] = row["count"]
        return cls._of_usable(split_df, counts)

    @classmethod
    def _of_usable(
        cls, split_df: DataFrame, counts: Mapping[str, np.ndarray]
    ) -> "Corpus":
        usable = sorted(
            name
            for name in counts
            if counts[name].sum(axis=0).min() >= MIN_REVIEWS_PER_LABEL
        )
        return cls(
            split_df.filter(col("dataset").isin(usable)),
            {name: counts[name][:NUM_FOLDS] for name in usable},
        )

    @property
    def datasets(self) -> list[str]:
        return list(self.train_counts)

    @property
    def train_sizes(self) -> dict[str, int]:
        return {
            dataset: int(counts.sum()) for dataset, counts in self.train_counts.items()
        }

    @property
    def train(self) -> DataFrame:
        return get_train_rows(self.rows)

    @property
    def held_out(self) -> DataFrame:
        return get_holdout_rows(self.rows)

    def only(self, datasets: Sequence[str]) -> "Corpus":
        counts = {
            name: count for name, count in self.train_counts.items() if name in datasets
        }
        return Corpus(self.rows.filter(col("dataset").isin(list(counts))), counts)

    def label_counts(self, dataset: str, without_fold: int | None = None) -> np.ndarray:
        return sum(
            count
            for fold, count in enumerate(self.train_counts[dataset])
            if fold != without_fold
        )

    def class_weights(
        self, dataset: str, without_fold: int | None = None
    ) -> np.ndarray:
        """Return balanced class weights: equal total weight per label and a mean sample weight of 1."""
        counts = self.label_counts(dataset, without_fold)
        return counts.sum() / (2 * counts)


@dataclass(frozen=True)
class TrainingSet:
    """Training data. ``vectors`` has ``dataset``, ``seed``, ``label``, ``fold`` and one vector column per block."""

    corpus: Corpus
    spaces: Mapping[str, FeatureSpace]
    vectors: DataFrame

    def examples(
        self, dataset: str, blocks: Sequence[str], without_fold: int | None = None
    ) -> DataFrame:
        """Return the training rows for one fit, with the feature blocks assembled into ``features``."""
        train_df = self.vectors.filter(
            (col("dataset") == dataset) & ~col("fold").eqNullSafe(without_fold)
        )
        if len(blocks) == 1:
            return train_df.withColumn("features", col(blocks[0]))
        return VectorAssembler(inputCols=list(blocks), outputCol="features").transform(
            train_df
        )


@contextmanager
def training_set(
    corpus: Corpus, spaces: Mapping[str, FeatureSpace], blocks: Sequence[str]
) -> Iterator[TrainingSet]:
    """Materialise the feature vectors in shared scratch storage for the duration of the context.

    Training reads them hundreds of times and recovers from these files after executor loss.
    """
    with scratch_folder(corpus.rows.sparkSession) as scratch:
        vectors = build_feature_vectors(
            corpus.train, spaces, blocks, keep=["dataset", "seed", "label", "fold"]
        )
        yield TrainingSet(
            corpus,
            spaces,
            (scratch / "vectors").write_table(vectors, partition_by=["dataset"]),
        )
