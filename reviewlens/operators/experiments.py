"""Model evaluation experiments on held-out reviews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from reviewlens.functions.behavior import BEHAVIOR_FEATURES
from reviewlens.functions.verdicts import EVALUATION_THRESHOLD
from reviewlens.models.classifiers import ALL_MODELS, HYBRID_FOREST, Suites
from reviewlens.models.features import BEHAVIOR, HYBRID, WORDS, FeatureSpace
from reviewlens.operators.metrics import (
    CONFUSION_COUNTS,
    METRICS,
    classification_metrics,
    verdict_metrics,
)
from reviewlens.operators.scoring import score, score_across_datasets
from reviewlens.operators.suite_training import train_forest_variants
from reviewlens.operators.training_set import Corpus
from reviewlens.sources.small_tables import collect_small, create_local_dataframe

ABLATION_VARIANTS = {
    "Hybrid": HYBRID,
    "Text only": (WORDS,),
    "Behavioral only": (BEHAVIOR,),
}
METRIC_HEADINGS = ("Model", "Accuracy", "Precision", "Recall", "F1", "AUC-ROC")
IMPORTANCE_SCHEMA = "dataset string, behavior string, importance double, rank int"


def evaluate(
    corpus: Corpus, suites: Suites, models: Sequence[str] = ALL_MODELS
) -> DataFrame:
    """Compute confusion counts and classification metrics per dataset and model."""
    metrics = classification_metrics(
        score(corpus.held_out, suites, models), ["dataset", "model"]
    )
    return metrics.select(
        "dataset", "model", *_test_count_columns(), *CONFUSION_COUNTS, *METRICS
    )


def ablation(corpus: Corpus, spaces: Mapping[str, FeatureSpace]) -> DataFrame:
    """Compare the F1 of the same forest configuration on hybrid, text-only and behavioral-only features."""
    suites = train_forest_variants(corpus, spaces, ABLATION_VARIANTS, min_leaf=1)
    scored = score(corpus.held_out, suites, list(ABLATION_VARIANTS))
    metrics = verdict_metrics(scored, ["dataset", "model"], _is_predicted_deceptive())
    return metrics.select(
        "dataset",
        col("model").alias("variant"),
        *_test_count_columns(),
        "tp",
        "fp",
        "f1",
    )


def cross_domain(
    sources: Corpus, spaces: Mapping[str, FeatureSpace], targets: Corpus
) -> DataFrame:
    """Train an untuned hybrid forest per source dataset and evaluate it on every other target's held-out reviews."""
    suites = train_forest_variants(sources, spaces, {HYBRID_FOREST: HYBRID}, min_leaf=2)
    scored = score_across_datasets(targets.held_out, suites, [HYBRID_FOREST], own=False)
    return classification_metrics(
        scored, ["model_dataset", "dataset"], _is_predicted_deceptive()
    ).select(
        col("model_dataset").alias("train_dataset"),
        col("dataset").alias("test_dataset"),
        *_test_count_columns(),
        *CONFUSION_COUNTS,
        *METRICS,
    )


def rank_behaviors(corpus: Corpus, spaces: Mapping[str, FeatureSpace]) -> DataFrame:
    """Rank behavioral features by impurity-based importance in a forest trained on those features only."""
    rows = []
    for dataset, suite in train_forest_variants(
        corpus, spaces, {BEHAVIOR: (BEHAVIOR,)}, min_leaf=1
    ).items():
        ranked = sorted(
            zip(BEHAVIOR_FEATURES, suite.classifiers[BEHAVIOR].influence),
            key=lambda item: (-item[1], item[0]),
        )
        rows += [
            (dataset, behavior, importance, rank)
            for rank, (behavior, importance) in enumerate(ranked, start=1)
        ]
    return create_local_dataframe(corpus.rows.sparkSession, rows, IMPORTANCE_SCHEMA)


def confusion_matrix(metrics: DataFrame, model: str = HYBRID_FOREST) -> DataFrame:
    """Reshape one model's counts from ``evaluate`` into a 2x2 confusion matrix per dataset."""

    def build_row(actual: str, genuine_col: str, deceptive_col: str) -> Column:
        predicted = [
            col(genuine_col).alias("pred_genuine"),
            col(deceptive_col).alias("pred_deceptive"),
        ]
        return struct(lit(actual).alias("actual"), *predicted)

    matrix = array(build_row("genuine", "tn", "fp"), build_row("deceptive", "fn", "tp"))
    return metrics.filter(col("model") == model).select("dataset", inline(matrix))


def format_metrics_markdown(metrics: DataFrame) -> str:
    """Format the output of ``evaluate`` as one Markdown table per dataset, to four decimal places."""
    rows = sorted(
        collect_small(metrics, "metric rows").to_pylist(),
        key=lambda row: ALL_MODELS.index(row["model"]),
    )
    sections = []
    for dataset in sorted({row["dataset"] for row in rows}):
        dataset_rows = [row for row in rows if row["dataset"] == dataset]
        table = [METRIC_HEADINGS, ["---"] * len(METRIC_HEADINGS)]
        table += [
            [row["model"], *(f"{row[metric]:.4f}" for metric in METRICS)]
            for row in dataset_rows
        ]
        sections.append(
            f"## {dataset}\n\n"
            + "".join(f"| {' | '.join(cells)} |\n" for cells in table)
        )
    return "\n".join(sections)


def _test_count_columns() -> list[Column]:
    return [col("reviews").alias("test_reviews"), col("positives")]


def _is_predicted_deceptive() -> Column:
    return col("probability") > EVALUATION_THRESHOLD
