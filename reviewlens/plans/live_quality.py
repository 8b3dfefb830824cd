"""Production model quality metrics, using user feedback as ground truth.

Each job reads the stored log in ``log_dir`` if provided, otherwise the ``predictions`` table.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reviewlens.functions import verdicts
from reviewlens.functions.times import utc_week_start
from reviewlens.operators.calibration import fit_sigmoids
from reviewlens.operators.feedback import judged
from reviewlens.operators.metrics import (
    METRICS,
    classification_metrics,
    roc_points,
    threshold_sweep,
)
from reviewlens.sources.prediction_log import read_predictions
from reviewlens.sources.versions import publish_job_outputs

MODEL_KEY_COLUMNS = ["dataset_used", "model_used"]


def feedback_confusion_matrix(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compute each model's confusion matrix, with the earliest prediction in each cell as an example."""

    def build_cell(positive: bool, flagged: bool) -> Column:
        in_cell = (col("label") == int(positive)) & (_was_flagged() == flagged)
        return struct(
            verdicts.label_name(lit(positive)).alias("actual_label"),
            verdicts.label_name(lit(flagged)).alias("predicted_label"),
            verdicts.outcome(lit(flagged), lit(positive)).alias("outcome"),
            count_if(in_cell).alias("predictions"),
            F.min(when(in_cell, struct("created_at", "id")))["id"].alias("first_id"),
        )

    cells = array(
        *(
            build_cell(positive, flagged)
            for positive, flagged in product((False, True), repeat=2)
        )
    )
    by_model = (
        _read_labelled_predictions(spark, data_dir, log_dir)
        .groupBy(*MODEL_KEY_COLUMNS)
        .agg(cells.alias("cells"))
    )
    return by_model.select(*MODEL_KEY_COLUMNS, inline("cells"))


def feedback_model_metrics(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compare the models by accuracy, precision, recall, F1 and exact ROC AUC, with one row per metric."""
    return (
        classification_metrics(
            _read_labelled_predictions(spark, data_dir, log_dir),
            MODEL_KEY_COLUMNS,
            _was_flagged(),
        )
        .unpivot([*MODEL_KEY_COLUMNS, "reviews"], list(METRICS), "metric", "score")
        .select(*MODEL_KEY_COLUMNS, "metric", col("reviews").alias("judged"), "score")
    )


def feedback_roc_curve(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compute each model's exact ROC curve, with one point per distinct logged score."""
    curves = roc_points(
        _read_labelled_predictions(spark, data_dir, log_dir), MODEL_KEY_COLUMNS
    )
    return curves.withColumn("point_no", col("point_no").cast("int")).withColumnRenamed(
        "score", "confidence_score"
    )


def feedback_threshold_sweep(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compute each model's precision and recall at six thresholds."""
    return threshold_sweep(
        _read_labelled_predictions(spark, data_dir, log_dir), MODEL_KEY_COLUMNS
    )


def sigmoid_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Fit a sigmoid per model to calibrate its logged scores against the feedback labels.

    Writes ``calibration``, which also records whether each fit converged and, if so, in how many iterations.
    """
    fits = fit_sigmoids(
        _read_labelled_predictions(spark, data_dir, log_dir),
        MODEL_KEY_COLUMNS,
        "probability",
    ).filter(
        (col("positives") > 0) & (col("negatives") > 0) & (col("distinct_scores") > 1)
    )
    with publish_job_outputs(spark, output_dir) as run:
        report = (run / "calibration").write_report(fits)
    return report.select(
        *MODEL_KEY_COLUMNS, "positives", "negatives", "slope", "intercept", "loss"
    )


def weekly_feedback_accuracy(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Compute each model's weekly accuracy from feedback and the running total of labels available for retraining."""
    cumulative_window = Window.partitionBy("model_used").orderBy("week_start")
    return (
        read_predictions(spark, data_dir, log_dir)
        .groupBy("model_used", utc_week_start(col("created_at")).alias("week_start"))
        .agg(
            count("*").alias("predictions"),
            count("user_feedback").alias("with_feedback"),
            count_if(col("user_feedback") == verdicts.CORRECT).alias("confirmed"),
        )
        .withColumn("accuracy", try_divide("confirmed", "with_feedback"))
        .withColumn("labels_to_date", F.sum("with_feedback").over(cumulative_window))
    )


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, log_dir: str | None
) -> DataFrame:
    return judged(read_predictions(spark, data_dir, log_dir)).withColumnRenamed(
        "confidence_score", "probability"
    )


def _was_flagged() -> Column:
    return col("predicted_label") == verdicts.DECEPTIVE
