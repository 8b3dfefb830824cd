"""Batch jobs that evaluate the deployed models and use them to score the review corpus and the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit

from reviewlens.functions.behavior import column_or_default
from reviewlens.functions.verdicts import DEFAULT_THRESHOLD
from reviewlens.models.classifiers import (
    DEPLOYED_MODELS,
    HYBRID_FOREST,
    LOGISTIC_REGRESSION,
)
from reviewlens.operators.feedback import cast_to_review_schema
from reviewlens.operators.metrics import (
    CONFUSION_COUNTS,
    METRICS,
    classification_metrics,
    approx_auc,
    threshold_sweep,
)
from reviewlens.operators.scoring import (
    score_with_verdicts,
    score,
    score_across_datasets,
    with_probabilities,
)
from reviewlens.operators.screening import has_model, screen
from reviewlens.operators.split import is_labelled
from reviewlens.operators.summaries import verdict_aggregates
from reviewlens.sources.deployed_models import load_deployed_models
from reviewlens.sources.tables import PREDICTIONS, REVIEWS
from reviewlens.sources.versions import publish_job_outputs


def saved_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole review corpus with the deployed linear text model."""
    suites = load_deployed_models(spark, data_dir, with_forests=False)
    scored = score_with_verdicts(
        REVIEWS.read_spread(spark, data_dir), suites, LOGISTIC_REGRESSION
    )
    return scored.select("review_id", "known_terms", "probability", "verdict")


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole review corpus with the deployed forest, using text and behavioural features."""
    suites = load_deployed_models(spark, data_dir)
    scored = score_with_verdicts(
        REVIEWS.read_spread(spark, data_dir), suites, HYBRID_FOREST
    )
    return scored.select("review_id", "probability", "verdict")


def catalog_product_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen every product with the deployed forest and flag those whose reviews are mostly deceptive.

    Writes the result to ``product_verdicts``.
    """
    suites = load_deployed_models(spark, data_dir)
    scored = score_with_verdicts(
        REVIEWS.read_spread(spark, data_dir), suites, HYBRID_FOREST
    )
    products = (
        scored.groupBy("dataset", column_or_default("product_id"))
        .agg(*verdict_aggregates())
        .drop("genuine")
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "product_verdicts").write_table(products)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disagreement between the two deployed models by rating, to reveal over-flagging of positive reviews."""
    suites = load_deployed_models(spark, data_dir)
    reviews = REVIEWS.read_spread(spark, data_dir).filter(
        has_model(suites, col("dataset"), lit(HYBRID_FOREST))
    )
    linear_prob = col("probabilities")[0]
    forest_prob = col("probabilities")[1]
    linear_flagged = linear_prob >= DEFAULT_THRESHOLD
    forest_flagged = forest_prob >= DEFAULT_THRESHOLD
    return (
        with_probabilities(reviews, suites, [LOGISTIC_REGRESSION, HYBRID_FOREST])
        .groupBy("dataset", column_or_default("rating"))
        .agg(
            count("*").alias("reviews"),
            count_if(linear_flagged & forest_flagged).alias("both_flag"),
            count_if(linear_flagged & ~forest_flagged).alias("only_linear"),
            count_if(~linear_flagged & forest_flagged).alias("only_forest"),
            count_if(~linear_flagged & ~forest_flagged).alias("neither"),
            avg(F.abs(linear_prob - forest_prob)).alias("mean_gap"),
        )
    )


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each deployed model on the labelled reviews of every dataset.

    A model ``passes`` if it predicts both classes and beats the majority-class baseline.
    """
    suites = load_deployed_models(spark, data_dir)
    scored = score_across_datasets(
        _read_labelled_reviews(spark, data_dir), suites, DEPLOYED_MODELS, own=True
    )
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    majority_count = greatest(tp + fn, fp + tn)
    return classification_metrics(scored, ["model_dataset", "model", "dataset"]).select(
        "model_dataset",
        "model",
        col("dataset").alias("review_dataset"),
        *CONFUSION_COUNTS,
        *METRICS,
        (majority_count / col("reviews")).alias("majority_accuracy"),
        ((tp + fp > 0) & (fn + tn > 0) & (tp + tn > majority_count)).alias("passes"),
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each deployed model's ROC AUC on its own dataset from a bounded-size summary."""
    scored = score(
        _read_labelled_reviews(spark, data_dir),
        load_deployed_models(spark, data_dir),
        DEPLOYED_MODELS,
    )
    return approx_auc(scored, ["dataset", "model"])


def threshold_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the deployed forest's precision and recall at six thresholds, and write them to ``thresholds``."""
    scored = score(
        _read_labelled_reviews(spark, data_dir),
        load_deployed_models(spark, data_dir),
        [HYBRID_FOREST],
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "thresholds").write_report(
            threshold_sweep(scored, ["dataset"])
        )


def prediction_log_rescoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore the logged reviews and flag changed verdicts. Writes ``rescored`` and leaves the log unmodified."""
    suites = load_deployed_models(spark, data_dir)
    logged_reviews = (
        cast_to_review_schema(PREDICTIONS.read_spread(spark, data_dir))
        .withColumnsRenamed({"dataset_used": "dataset", "model_used": "model_key"})
        .filter(has_model(suites, col("dataset"), col("model_key")))
        .withColumn("threshold", lit(DEFAULT_THRESHOLD))
        .drop("trust_score")
    )
    rescored = screen(logged_reviews, suites).select(
        "id",
        "probability",
        col("predicted_label").alias("old_label"),
        col("verdict").alias("new_label"),
        (col("predicted_label") != col("verdict")).alias("changed"),
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "rescored").write_table(rescored)


def _read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return REVIEWS.read_spread(spark, data_dir).filter(is_labelled())
