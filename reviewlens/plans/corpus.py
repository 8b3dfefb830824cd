"""Batch jobs for splitting the labelled corpus and for CSV export and import."""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.split import (
    hold_out_by_id,
    is_labelled,
    label_balance,
    stratify,
)
from reviewlens.sources.review_csv import read_review_csv, write_review_csv
from reviewlens.sources.tables import REVIEWS, list_dataset_names
from reviewlens.sources.versions import publish_job_outputs

STRATUM_COLUMNS = ("review_id", "dataset", "label")


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create an 80/20 train/test split per dataset, stratified by label, and assign training reviews to three folds.

    Writes ``split`` for later experiments, and writes reviews without a valid label to ``unlabelled``.
    """
    reviews = REVIEWS.read(spark, data_dir)
    with publish_job_outputs(spark, output_dir) as run_dir:
        (run_dir / "unlabelled").write_table(reviews.filter(~is_labelled()))
        return (run_dir / "split").write_table(
            stratify(reviews.select(*STRATUM_COLUMNS))
        )


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the labelled reviews, with split assignments that stay stable as the corpus grows."""
    return hold_out_by_id(REVIEWS.read(spark, data_dir).select(*STRATUM_COLUMNS))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's label distribution, balanced class weights and majority-class baseline accuracy."""
    return label_balance(stratify(REVIEWS.read(spark, data_dir)))


def review_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV directory per dataset and read it back; lossless except that empty strings become null."""
    reviews = REVIEWS.read(spark, data_dir)
    datasets = list_dataset_names(reviews)
    with publish_job_outputs(spark, output_dir) as run_dir:
        write_review_csv(reviews, run_dir, datasets)
    return read_review_csv(run_dir, datasets)
