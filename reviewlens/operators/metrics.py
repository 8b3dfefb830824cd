"""Exact classification metrics for scored rows, computed for many datasets and models at once.

Input rows have a ``probability`` (any score where higher means more likely deceptive) and a ``label``
of 0 or 1. Rows are aggregated by score before sorting, so frequent ties do not cause skew.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    signum,
    struct,
    try_divide,
    when,
)

from reviewlens.functions.verdicts import EVALUATION_THRESHOLD, SWEEP_THRESHOLDS
from reviewlens.operators.ranking import SLICE, assign_range_slices, with_running_totals

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1", "auc")

SKETCH_QUANTILES = 1000
SKETCH_ACCURACY = 10_000


def classification_metrics(
    scored_df: DataFrame, keys: Sequence[str], is_flagged: Column | None = None
) -> DataFrame:
    """Compute the ``verdict_metrics`` columns and the exact ROC ``auc`` per group in a single pass.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counted
    as half. It is null if there are no such pairs. Pairs are counted within each score range, then across ranges.
    """
    positives = (col("tp") + col("fn")).cast("double")
    negatives = col("fp") + col("tn")
    sum_exprs = [F.sum(name).alias(name) for name in (*CONFUSION_COUNTS, "wins")]
    neg_in_slice = (
        F.sum(negatives).over(Window.partitionBy(*keys, SLICE).orderBy("probability"))
        - negatives / 2
    )
    neg_before_slice = (
        F.sum(negatives).over(Window.partitionBy(*keys).orderBy(SLICE)) - negatives
    )
    score_counts_df = scored_df.groupBy(*keys, "probability").agg(
        *_confusion_counts(is_flagged)
    )
    totals_df = (
        assign_range_slices(score_counts_df, keys, col("probability"))
        .withColumn("wins", positives * neg_in_slice)
        .groupBy(*keys, SLICE)
        .agg(*sum_exprs)
        .withColumn("wins", col("wins") + positives * neg_before_slice)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return (
        _with_ratios(totals_df)
        .withColumn("auc", try_divide("wins", positives * negatives))
        .drop("wins")
    )


def verdict_metrics(
    scored_df: DataFrame, keys: Sequence[str], is_flagged: Column | None = None
) -> DataFrame:
    """Compute confusion counts, ``reviews``, ``positives``, accuracy, precision, recall and F1 per group.

    Ratios with a zero denominator are 0. By default, a review is flagged if its probability is at least 0.5.
    """
    return _with_ratios(scored_df.groupBy(*keys).agg(*_confusion_counts(is_flagged)))


def roc_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ROC curve: point 0 at the origin, then one point per distinct score, descending.

    Groups that do not contain both labels are omitted.
    """
    score_counts_df = scored_df.groupBy(*keys, "probability").agg(
        F.sum("label").alias("tp"),
        F.sum(1 - col("label")).alias("fp"),
        lit(1).alias("points"),
    )
    origin_flags = when(col("running_points") == 1, lit([True, False])).otherwise(
        lit([False])
    )
    curve_df = (
        with_running_totals(
            score_counts_df, keys, desc("probability"), ["tp", "fp", "points"]
        )
        .filter((col("total_tp") > 0) & (col("total_fp") > 0))
        .withColumn("origin", explode(origin_flags))
    )
    point_no, tp, fp = (
        when(col("origin"), 0).otherwise(col(f"running_{n}"))
        for n in ("points", "tp", "fp")
    )
    return curve_df.select(
        *keys,
        point_no.alias("point_no"),
        when(~col("origin"), col("probability")).alias("score"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / col("total_tp")).alias("tpr"),
        (fp / col("total_fp")).alias("fpr"),
    )


def threshold_sweep(
    scored_df: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[Decimal] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute precision and recall per group and threshold, using one aggregation for all thresholds."""
    is_positive = col("label") == 1

    def count_at_threshold(threshold: Decimal) -> Column:
        is_flagged = col("probability") >= lit(threshold)
        return struct(
            threshold_column(threshold),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & is_positive).alias("tp"),
            count_if(is_positive).alias("positives"),
        )

    return (
        scored_df.groupBy(*keys)
        .agg(array(*map(count_at_threshold, thresholds)).alias("sweep"))
        .select(*keys, inline("sweep"))
        .withColumn("precision", _safe_divide(col("tp"), col("flagged")))
        .withColumn("recall", _safe_divide(col("tp"), col("positives")))
    )


def threshold_column(threshold: Decimal) -> Column:
    return lit(threshold).cast("decimal(3,2)").alias("threshold")


def approx_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact label counts and the AUC to within 0.002 for each group that has both labels.

    Each label's scores are summarised by a mergeable quantile sketch, so the shuffle size per task is
    fixed. The estimate is the AUC of the two sets of evenly spaced quantiles.
    """
    levels = expr(
        f"array({', '.join(f'{(n + 0.5) / SKETCH_QUANTILES}D' for n in range(SKETCH_QUANTILES))})"
    )

    def build_label_aggregates(label: int, name: str) -> list[Column]:
        scores = when(col("label") == label, col("probability"))
        return [
            count(scores).alias(name),
            percentile_approx(scores, levels, SKETCH_ACCURACY).alias(f"{name}_at"),
        ]

    def add_pairwise_wins(wins: Column, pos_score: Column) -> Column:
        return aggregate(
            "negatives_at",
            wins,
            lambda acc, neg_score: acc + (signum(pos_score - neg_score) + 1) / 2,
        )

    auc = aggregate("positives_at", lit(0.0), add_pairwise_wins) / SKETCH_QUANTILES**2
    return (
        scored_df.groupBy(*keys)
        .agg(
            *build_label_aggregates(1, "positives"),
            *build_label_aggregates(0, "negatives"),
        )
        .filter((col("positives") > 0) & (col("negatives") > 0))
        .select(*keys, "positives", "negatives", auc.alias("auc"))
    )


def _confusion_counts(is_flagged: Column | None) -> list[Column]:
    is_flagged = (
        col("probability") >= EVALUATION_THRESHOLD if is_flagged is None else is_flagged
    )
    is_positive = col("label") == 1
    cells = (
        is_flagged & is_positive,
        is_flagged & ~is_positive,
        ~is_flagged & is_positive,
        ~is_flagged & ~is_positive,
    )
    return [count_if(cell).alias(name) for name, cell in zip(CONFUSION_COUNTS, cells)]


def _with_ratios(counts_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    return counts_df.withColumns(
        {
            "reviews": tp + fp + fn + tn,
            "positives": tp + fn,
            "accuracy": _safe_divide(tp + tn, tp + fp + fn + tn),
            "precision": _safe_divide(tp, tp + fp),
            "recall": _safe_divide(tp, tp + fn),
            "f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))
