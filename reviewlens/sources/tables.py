"""Input table definitions. Each table is a Parquet file or folder named ``<table>.parquet`` in the data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.errors import InvalidInputError
from reviewlens.sources.small_tables import to_struct_type, collect_small
from reviewlens.sources.storage import Folder

SCAN_BYTES_PER_TASK = 128 << 20

METADATA = ("rating", "verified_purchase", "reviewer_review_count")
SETTINGS = ("dataset", "model_key", "threshold")
_SETTINGS_SCHEMA = "dataset string, model_key string, threshold double"


@dataclass(frozen=True)
class Table:
    """A table's declared schema. Missing ``optional`` columns are read as null."""

    name: str
    schema: str
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return to_struct_type(self.schema).names

    def locate(self, spark: SparkSession, data_dir: str) -> Folder:
        """Return the table's location after validating that it exists and has the required columns."""
        location = Folder(spark, str(data_dir)) / f"{self.name}.parquet"
        self.check_columns(location.read_table().columns, location.path)
        return location

    def check_columns(self, actual_columns: list[str], origin: str) -> None:
        missing_columns = [
            name
            for name in self.columns
            if name not in actual_columns and name not in self.optional
        ]
        if missing_columns:
            raise InvalidInputError(
                f"{origin} lacks the required columns {', '.join(missing_columns)}"
            )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.locate(spark, data_dir).read_table(self.schema)

    def read_spread(
        self, spark: SparkSession, data_dir: str, distinct: bool = False
    ) -> DataFrame:
        """Read the table for expensive per-row processing, repartitioning if it is too small to use every core.

        A table with enough files or bytes is not repartitioned, which avoids a shuffle. With ``distinct``,
        rows are deduplicated on the first column.
        """
        location = self.locate(spark, data_dir)
        df = location.read_table(self.schema)
        if distinct:
            df = df.dropDuplicates(df.columns[:1])
        parallelism = spark.sparkContext.defaultParallelism
        file_count, total_bytes = location.files_and_bytes()
        if file_count < parallelism and total_bytes < parallelism * SCAN_BYTES_PER_TASK:
            return df.repartition(parallelism, df.columns[0])
        return df


REVIEWS = Table(
    "reviews",
    "review_id bigint, dataset string, review_text string, rating int, verified_purchase int, "
    "reviewer_id string, product_id string, review_date date, reviewer_review_count int, label int",
    optional=(*METADATA, "reviewer_id", "product_id", "review_date"),
)
SUBMISSIONS = Table(
    "submissions",
    "submission_id bigint, submitted_at timestamp, review_text string, rating int, verified_purchase int, "
    f"reviewer_review_count int, {_SETTINGS_SCHEMA}",
    optional=METADATA,
)
PREDICTIONS = Table(
    "predictions",
    "id string, review_text string, predicted_label string, confidence_score decimal(6,4), "
    "trust_score decimal(5,1), model_used string, dataset_used string, source string, product_asin string, "
    "rating int, verified_purchase boolean, reviewer_review_count int, user_feedback string, "
    "created_at timestamp",
    optional=(*METADATA, "product_asin", "user_feedback"),
)
FEEDBACK_EVENTS = Table(
    "feedback_events",
    "feedback_id bigint, prediction_id string, feedback string, given_at timestamp",
)
SUBMISSION_FEEDBACK = Table(
    "submission_feedback",
    "feedback_id bigint, submission_id bigint, feedback string, given_at timestamp",
)
CSV_UPLOADS = Table(
    "csv_uploads",
    f"upload_id bigint, uploaded_at timestamp, file_name string, content string, {_SETTINGS_SCHEMA}",
)
SCRAPE_REQUESTS = Table(
    "scrape_requests",
    f"request_id bigint, requested_at timestamp, url string, max_reviews int, {_SETTINGS_SCHEMA}",
    optional=("max_reviews",),
)
FETCHED_PAGES = Table(
    "fetched_pages",
    "fetch_id bigint, request_id bigint, page_number int, fetched_at timestamp, http_status int, html string",
)
STOP_WORDS = Table("stop_words", "word string")
SAVED_MODELS = Table(
    "saved_models",
    "dataset string, intercept double, behavior_names array<string>, behavior_means array<double>, "
    "behavior_scales array<double>",
)
SAVED_TERMS = Table(
    "saved_terms",
    "dataset string, term string, idf double, coefficient double, importance double",
)
SAVED_TREES = Table(
    "saved_trees",
    "tree_id bigint, dataset string, nodes array<struct<kind string, feature string, cut double, "
    "left_node int, right_node int, genuine_weight double, deceptive_weight double>>",
)


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return sorted(
        collect_small(STOP_WORDS.read(spark, data_dir), "stop words")[
            "word"
        ].to_pylist()
    )


def read_distinct_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read submissions deduplicated by id. Redeliveries are exact duplicates and are dropped before repartitioning."""
    return SUBMISSIONS.read_spread(spark, data_dir, distinct=True)


def list_dataset_names(reviews: DataFrame) -> list[str]:
    return sorted(
        collect_small(reviews.select("dataset").distinct(), "datasets")[
            "dataset"
        ].to_pylist()
    )
