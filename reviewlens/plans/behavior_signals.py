"""Batch jobs that compute behavioural features of reviews and their statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from reviewlens.functions.behavior import (
    BEHAVIOR_FEATURES,
    behaviors,
    extract_style_features,
)
from reviewlens.operators.feature_fitting import fit_scaler
from reviewlens.operators.skew import attach
from reviewlens.operators.split import stratify, get_train_rows
from reviewlens.sources.small_tables import broadcast_if_small
from reviewlens.sources.tables import REVIEWS, SAVED_MODELS, SUBMISSIONS
from reviewlens.sources.versions import publish_job_outputs

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_ACCURACY = 1000


def behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten behavioural features of every review from its metadata and writing style."""
    return REVIEWS.read_spread(spark, data_dir).select(
        "review_id", *behaviors(col("review_text"))
    )


def unicode_text_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the style features displayed with each submission's verdict, using Unicode-aware letter counts."""
    features = SUBMISSIONS.read_spread(spark, data_dir).select(
        "submission_id", *extract_style_features(col("review_text"))
    )
    return features.dropDuplicates(["submission_id"])


def scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each behavioural feature's mean and scale on each dataset's training split, and write them to ``scaler``."""
    train_df = get_train_rows(stratify(REVIEWS.read_spread(spark, data_dir)))
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "scaler").write_table(fit_scaler(train_df))


def scaled_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the submissions' behavioural features with the deployed scaler, adding a variant clipped at zero."""
    entries = inline(arrays_zip("behavior_names", "behavior_means", "behavior_scales"))
    scalers = SAVED_MODELS.read(spark, data_dir).select(
        "dataset", entries.alias("behavior", "mean", "scale")
    )
    scaled = (col("raw_value") - col("mean")) / col("scale")
    return (
        SUBMISSIONS.read_spread(spark, data_dir)
        .select("submission_id", "dataset", *behaviors(col("review_text")))
        .dropDuplicates(["submission_id", "dataset"])
        .unpivot(
            ["submission_id", "dataset"],
            list(BEHAVIOR_FEATURES),
            "behavior",
            "raw_value",
        )
        .join(broadcast_if_small(scalers), ["dataset", "behavior"])
        .select(
            "submission_id",
            "behavior",
            "raw_value",
            scaled.alias("scaled"),
            greatest(scaled, lit(0.0)).alias("non_negative"),
        )
    )


def approx_behavior_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each behavioural feature's quartiles per dataset, with a relative rank error of at most 0.001."""

    def estimate_quartiles(feature: str) -> Column:
        estimates = percentile_approx(feature, QUARTILES, QUARTILE_ACCURACY)
        return struct(lit(feature).alias("behavior"), estimates.alias("estimates"))

    return (
        REVIEWS.read_spread(spark, data_dir)
        .select("dataset", *behaviors(col("review_text")))
        .groupBy("dataset")
        .agg(
            count("*").alias("reviews"),
            array(*map(estimate_quartiles, BEHAVIOR_FEATURES)).alias("sketches"),
        )
        .select("dataset", "reviews", inline("sketches"))
        .select(
            "dataset",
            "behavior",
            "reviews",
            posexplode("estimates").alias("position", "estimate"),
        )
        .select(
            "dataset",
            "behavior",
            (col("position") + 1).alias("quartile"),
            "reviews",
            "estimate",
        )
    )


def product_rating_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's deviation from its product's average, an indicator of fake reviews.

    Averages are aggregated and joined back to avoid skew: a window would put a popular product in one partition.
    """
    product_key = ["dataset", "product_id"]
    reviews = REVIEWS.read(spark, data_dir).select("review_id", *product_key, "rating")
    product_stats = (
        reviews.filter(col("product_id").isNotNull())
        .groupBy(*product_key)
        .agg(
            count("rating").alias("product_ratings"),
            avg("rating").alias("product_mean"),
        )
    )
    return attach(reviews, product_stats, product_key, row_id="review_id").select(
        "review_id",
        "product_ratings",
        "product_mean",
        (col("rating") - col("product_mean")).alias("deviation"),
    )
