"""Text feature engineering jobs: tokenization, vocabulary fitting and feature vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    inline,
    lit,
    row_number,
    size,
    unwrap_udt,
    when,
)

from reviewlens.functions import text
from reviewlens.functions.arrays import value_counts
from reviewlens.models.classifiers import ModelSuite
from reviewlens.models.features import (
    BEHAVIOR,
    CHARS,
    HYBRID,
    VOCABULARY_SIZES,
    WORDS,
    FeatureSpace,
)
from reviewlens.operators.feature_fitting import (
    count_grams,
    count_reviews,
    count_terms,
    fit_feature_spaces,
    fit_vocabulary,
)
from reviewlens.operators.frequent_terms import estimate_frequent_terms
from reviewlens.operators.split import is_labelled, stratify, get_train_rows
from reviewlens.operators.vectors import (
    build_feature_vectors,
    compute_term_weights,
    explode_sparse_vector,
)
from reviewlens.sources.model_store import ModelStore
from reviewlens.sources.tables import REVIEWS, read_stop_words
from reviewlens.sources.versions import publish_job_outputs

TOP_TERMS_LIMIT = 100


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review and remove ASCII punctuation, stop words and single-character words."""
    clean_words = text.clean_words(col("review_text"), read_stop_words(spark, data_dir))
    return (
        REVIEWS.read_spread(spark, data_dir)
        .withColumn("kept", clean_words)
        .select(
            "review_id",
            array_join("kept", " ").alias("clean_text"),
            size("kept").alias("kept_words"),
        )
    )


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigrams and bigrams per review. Counts are computed within each row to avoid a shuffle."""
    term_counts = value_counts(
        text.terms(col("review_text"), read_stop_words(spark, data_dir))
    )
    ngram_size = when(col("term").contains(" "), 2).otherwise(1)
    return (
        REVIEWS.read_spread(spark, data_dir)
        .select("review_id", inline(term_counts).alias("term", "occurrences"))
        .select("review_id", "term", ngram_size.alias("ngram_size"), "occurrences")
    )


def hashed_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each review's tokens in 512 hash buckets. Feature hashing needs no fitted vocabulary."""
    return (
        REVIEWS.read_spread(spark, data_dir)
        .withColumn("occupied", value_counts(text.token_buckets(col("review_text"))))
        .select(
            "review_id",
            aggregate(
                "occupied.count", lit(0), lambda total, count: total + count
            ).alias("tokens"),
            col("occupied.value").alias("buckets"),
            col("occupied.count").alias("counts"),
        )
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequent terms per dataset and label in bounded memory."""
    labelled_reviews = REVIEWS.read_spread(spark, data_dir).filter(is_labelled())
    terms = text.terms(col("review_text"), read_stop_words(spark, data_dir))
    return estimate_frequent_terms(
        labelled_reviews, ["dataset", "label"], terms, TOP_TERMS_LIMIT
    )


def word_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary of 5,000 unigrams and bigrams on each dataset's training split.

    Writes the result to ``vocabulary``.
    """
    train_df = get_train_rows(stratify(REVIEWS.read_spread(spark, data_dir)))
    term_counts = count_terms(train_df, read_stop_words(spark, data_dir))
    term_index = row_number().over(Window.partitionBy("dataset").orderBy("term")) - 1
    vocabulary = fit_vocabulary(
        term_counts, count_reviews(train_df), VOCABULARY_SIZES[WORDS]
    ).select(
        "dataset",
        "term",
        term_index.alias("term_index"),
        "doc_count",
        "total_count",
        "idf",
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "vocabulary").write_table(vocabulary)


def char_ngram_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary of 2,500 character n-grams per dataset to capture punctuation and misspellings.

    Writes the result to ``vocabulary``.
    """
    train_df = get_train_rows(stratify(REVIEWS.read_spread(spark, data_dir)))
    vocabulary = fit_vocabulary(
        count_grams(train_df), count_reviews(train_df), VOCABULARY_SIZES[CHARS]
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        return (run_dir / "vocabulary").write_table(
            vocabulary.withColumnRenamed("term", "gram").drop("rank")
        )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each review using the vocabulary fitted on its dataset's training split."""
    reviews = REVIEWS.read_spread(spark, data_dir)
    spaces = _fit_on_train_split(reviews, read_stop_words(spark, data_dir), [WORDS])
    weights = compute_term_weights(reviews, spaces, keep=["review_id", "dataset"])
    return weights.select("review_id", "term", "dataset", "weight")


def hybrid_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feature matrix in long format: TF-IDF weights followed by ten standardised behavioural features.

    Writes the vocabulary and scaler to ``fitted`` and one row of Spark ML vectors per review to ``features``.
    """
    reviews = REVIEWS.read_spread(spark, data_dir)
    spaces = _fit_on_train_split(reviews, read_stop_words(spark, data_dir), HYBRID)
    vectors = build_feature_vectors(
        reviews, spaces, HYBRID, keep=["review_id", "dataset", "label"]
    )
    with publish_job_outputs(spark, output_dir) as run_dir:
        ModelStore(run_dir / "fitted").publish(
            {dataset: ModelSuite(space, {}) for dataset, space in spaces.items()}
        )
        features_df = (run_dir / "features").write_table(vectors)

    def explode_block(block: str, offset: Column) -> DataFrame:
        return features_df.select(
            "review_id", offset.alias("first_index"), explode_sparse_vector(block)
        ).select(
            "review_id",
            (col("first_index") + col("index")).alias("feature_index"),
            col("value").alias("feature_value"),
        )

    return explode_block(WORDS, lit(0)).unionByName(
        explode_block(BEHAVIOR, unwrap_udt(WORDS)["size"])
    )


def _fit_on_train_split(
    reviews: DataFrame, stop_words: list[str], blocks: Sequence[str]
) -> dict[str, FeatureSpace]:
    train_df = get_train_rows(stratify(reviews))
    return fit_feature_spaces(train_df, count_reviews(train_df), stop_words, blocks)
