"""Deterministic train/test splits of labelled reviews."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    md5,
    pmod,
    row_number,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from reviewlens.sources.small_tables import broadcast_if_small

TRAIN = "train"
TEST = "test"

# Hold out one in five reviews using a seeded hash, and split the rest into three folds.
HOLDOUT_DIVISOR = 5
SEED = 42
NUM_FOLDS = 3

STRATUM_KEY = ["dataset", "label"]
BUCKET_DIGITS = 3


def is_labelled() -> Column:
    """Return true for labels 0 and 1, and false for any other value or null."""
    return col("label").isNotNull() & col("label").isin(0, 1)


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("split") == TRAIN)


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("split") == TEST)


def stratify(reviews: DataFrame, key: Sequence[str] = ("review_id",)) -> DataFrame:
    """Return labelled reviews with ``split`` and ``fold``, stratified exactly by dataset and label.

    Each stratum is ordered by the hash of the first ``key`` column. The first fifth is held out and
    the rest is split into folds. Fold boundaries are computed from the key and stratum columns only.
    Each review is then assigned by comparison with those boundaries, so review text is never shuffled.
    """
    labelled_df = reviews.filter(is_labelled())
    sort_key = struct(_seeded_hash(key[0]).alias("digest"), *key)
    boundaries_df = _find_fold_boundaries(
        labelled_df.select(*STRATUM_KEY, sort_key.alias("place"))
    )
    fold = coalesce(
        *(when(col("place") >= col(f"start{n}"), n) for n in reversed(range(NUM_FOLDS)))
    )
    return (
        labelled_df.withColumn("place", sort_key)
        .join(broadcast_if_small(boundaries_df), STRATUM_KEY)
        .withColumn("fold", fold)
        .select(
            *reviews.columns,
            when(col("fold").isNull(), TEST).otherwise(TRAIN).alias("split"),
            "fold",
        )
    )


def compute_split_sizes(stratum_size: int) -> list[int]:
    """Return the fold sizes that ``stratify`` produces for a stratum, followed by the holdout size."""
    holdout_size = (2 * stratum_size + HOLDOUT_DIVISOR) // (2 * HOLDOUT_DIVISOR)
    boundaries = [
        -(-fold * (stratum_size - holdout_size) // NUM_FOLDS)
        for fold in range(NUM_FOLDS + 1)
    ]
    return [*(end - start for start, end in pairwise(boundaries)), holdout_size]


def hold_out_by_id(reviews: DataFrame) -> DataFrame:
    """Return labelled reviews with a stable ``split`` that depends only on ``review_id``."""
    hash_bucket = pmod(xxhash64("review_id", lit(SEED)), lit(HOLDOUT_DIVISOR))
    return reviews.filter(is_labelled()).withColumn(
        "split", when(hash_bucket == 0, TEST).otherwise(TRAIN)
    )


def label_balance(split_df: DataFrame) -> DataFrame:
    """Compute the class share, balanced class weight and majority-class accuracy per dataset, split and label."""
    split_window = Window.partitionBy("dataset", "split")
    total = F.sum("reviews").over(split_window)
    return (
        split_df.groupBy("dataset", "split", "label")
        .agg(count("*").alias("reviews"))
        .withColumns(
            {
                "share": col("reviews") / total,
                "class_weight": total
                / (count("*").over(split_window) * col("reviews")),
                "majority_accuracy": F.max("reviews").over(split_window) / total,
            }
        )
    )


def _seeded_hash(key: str) -> Column:
    return md5(concat(col(key).cast("string"), lit(f"|{SEED}")))


def _find_fold_boundaries(sort_keys_df: DataFrame) -> DataFrame:
    """Return the sort key (``place``) of each fold's first row, per stratum.

    Row counts per hash prefix identify the buckets that contain a boundary, and only those are sorted.
    Hashes are uniformly distributed, so each bucket holds about 1 in 4,096 rows of its stratum.
    """
    bucketed_df = sort_keys_df.withColumn(
        "bucket", substring("place.digest", 1, BUCKET_DIGITS)
    )
    stratum_window = Window.partitionBy(*STRATUM_KEY)
    holdout_size = floor(col("total") / HOLDOUT_DIVISOR + 0.5)
    fold_start = holdout_size + ceil(
        col("fold") * (col("total") - holdout_size) / NUM_FOLDS
    )
    boundary_buckets_df = (
        bucketed_df.groupBy(*STRATUM_KEY, "bucket")
        .count()
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("bucket")) - col("count"),
        )
        .withColumn("total", F.sum("count").over(stratum_window))
        .withColumn("fold", explode(lit(list(range(NUM_FOLDS)))))
        .withColumn("offset", fold_start - col("before"))
        .filter(col("offset").between(0, col("count") - 1))
        .groupBy(*STRATUM_KEY, "bucket")
        .agg(map_from_entries(collect_list(struct("offset", "fold"))).alias("fold_at"))
    )
    offset = (
        row_number().over(Window.partitionBy(*STRATUM_KEY, "bucket").orderBy("place"))
        - 1
    )
    return (
        bucketed_df.join(
            broadcast_if_small(boundary_buckets_df), [*STRATUM_KEY, "bucket"]
        )
        .withColumn("fold", try_element_at("fold_at", offset.cast("long")))
        .groupBy(*STRATUM_KEY)
        .agg(
            *(
                F.min(when(col("fold") == n, col("place"))).alias(f"start{n}")
                for n in range(NUM_FOLDS)
            )
        )
    )
