"""Persistent log of predictions and the user feedback on them."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    lit,
    md5,
    regexp_replace,
    substring,
)

from reviewlens.errors import InvalidInputError
from reviewlens.functions import verdicts
from reviewlens.functions.behavior import column_or_default
from reviewlens.functions.times import utc_date
from reviewlens.sources.commits import CommitLog
from reviewlens.sources.keyed_table import KeyedTable
from reviewlens.sources.small_tables import to_struct_type
from reviewlens.sources.storage import Folder, materialize
from reviewlens.sources.tables import FEEDBACK_EVENTS, PREDICTIONS

# Ingestion sources for reviews.
MANUAL = "manual"
URL_SCRAPE = "url_scrape"
CSV_UPLOAD = "csv_upload"

MAX_LOGGED_CHARACTERS = 2000
DATE_COLUMN = "log_date"
STORED_SCHEMA = f"{PREDICTIONS.schema}, {DATE_COLUMN} date"
TABLES_PER_COMPACTION = 8


def make_log_id(source: str, key_columns: Sequence[str]) -> Column:
    """Build a name-based UUID from the source and key columns, so rescoring a review yields the same id."""
    digest = md5(
        concat_ws("/", lit(source), *(col(name).cast("string") for name in key_columns))
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def to_log_rows(
    screened_df: DataFrame,
    source: str,
    key_columns: Sequence[str],
    timestamp_column: str,
    product: str | None = None,
) -> DataFrame:
    """Project screened reviews to the log schema. ``product`` is the name of the product ASIN column, if any."""
    return screened_df.select(
        make_log_id(source, key_columns).alias("id"),
        substring("review_text", 1, MAX_LOGGED_CHARACTERS).alias("review_text"),
        col("verdict").alias("predicted_label"),
        verdicts.round_half_up(col("probability"), 4)
        .cast("decimal(6,4)")
        .alias("confidence_score"),
        col("trust_score").cast("decimal(5,1)"),
        col("model_key").alias("model_used"),
        col("dataset").alias("dataset_used"),
        lit(source).alias("source"),
        (col(product) if product else lit(None).cast("string")).alias("product_asin"),
        column_or_default("rating"),
        (column_or_default("verified_purchase") != 0).alias("verified_purchase"),
        column_or_default("reviewer_review_count"),
        lit(None).cast("string").alias("user_feedback"),
        col(timestamp_column).alias("created_at"),
    )


def submissions_to_log_rows(screened_df: DataFrame) -> DataFrame:
    return to_log_rows(
        screened_df.filter(col("probability").isNotNull()),
        MANUAL,
        ["submission_id"],
        "submitted_at",
    )


@dataclass(frozen=True)
class PredictionLog:
    """Prediction log with atomic batch appends and support for concurrent writers.

    Each batch is a table clustered by date. Size-tiered compaction keeps the table count logarithmic
    in the size of the log. Feedback updates rows by id using merge-on-read: updates are stored
    separately, so the write cost scales with the number of clicks rather than the size of the log.
    """

    folder: Folder

    def start_from(self, predictions_df: DataFrame) -> "PredictionLog":
        """Backfill missing rows from a previously persisted log, even if this log already has data."""
        self._add(
            predictions_df, predictions_df.agg(collect_set(_log_date())).first()[0]
        )
        return self

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows with new ids and return all stored rows for the dates in ``df``.

        The whole batch is rejected if any row violates a constraint. Duplicates have the same
        ``created_at``, so deduplication only scans those dates.
        """
        if (
            df.schema.simpleString()
            != to_struct_type(PREDICTIONS.schema).simpleString()
        ):
            raise InvalidInputError(
                f"log rows must have the columns {PREDICTIONS.schema}"
            )
        df = materialize(df)
        invalid_count, dates = df.agg(
            count_if(_violates_constraints()), collect_set(_log_date())
        ).first()
        if invalid_count:
            raise InvalidInputError(
                f"{invalid_count} log rows lack a required value or have an unknown label or feedback"
            )
        self._add(df, dates)
        return self._on_days(self._tables(), dates).drop(DATE_COLUMN)

    def apply_feedback(self, clicks_df: DataFrame) -> None:
        """Upsert validated feedback events. Events older than the stored click have no effect."""
        self._feedback.upsert(clicks_df)

    def as_logged(self) -> DataFrame:
        """Return the rows as originally appended, without later feedback."""
        return self._commits.read(self._tables(), PREDICTIONS.schema)

    def read(self) -> DataFrame:
        """Return rows with the latest feedback applied, plus its ``feedback_id`` and whether it ``changed`` the row."""
        clicks_df = self._feedback.read().withColumnRenamed("prediction_id", "id")
        latest_feedback = coalesce("feedback", "user_feedback")
        return (
            self.as_logged()
            .join(clicks_df, "id", "left")
            .withColumns(
                {
                    "changed": ~latest_feedback.eqNullSafe(col("user_feedback")),
                    "user_feedback": latest_feedback,
                }
            )
            .select(*PREDICTIONS.columns, "feedback_id", "changed")
        )

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.folder / "verdicts")

    @property
    def _feedback(self) -> KeyedTable:
        folder = self.folder / "feedback"
        return KeyedTable(
            folder,
            FEEDBACK_EVENTS.schema,
            ["prediction_id"],
            newest_by=["given_at", "feedback_id"],
        )

    def _tables(self) -> list[dict]:
        return self._commits.latest().get("tables", [])

    def _on_days(self, tables: Sequence[dict], dates: Sequence[date]) -> DataFrame:
        return self._commits.read(
            _filter_tables_by_date(tables, dates), STORED_SCHEMA
        ).filter(col(DATE_COLUMN).isin(dates))

    def _add(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Commit rows with new ids, then compact. After a commit conflict, only newly added tables are scanned."""
        scanned_tables, staged_table = [], None

        def prepare_commit(state: dict) -> dict | None:
            nonlocal df, staged_table
            tables = state.get("tables", [])
            new_tables = [
                table
                for table in _filter_tables_by_date(tables, dates)
                if table not in scanned_tables
            ]
            scanned_tables.extend(new_tables)
            existing_ids_df = (
                self._on_days(new_tables, dates).select("id") if new_tables else None
            )
            if (
                staged_table is None
                or existing_ids_df
                and not df.join(existing_ids_df, "id", "left_semi").isEmpty()
            ):
                staged_table = self._store(
                    (
                        df.join(existing_ids_df, "id", "left_anti")
                        if existing_ids_df
                        else df
                    ),
                    min(dates),
                    max(dates),
                )
                df = self._commits.read([staged_table], PREDICTIONS.schema)
            return {"tables": [*tables, staged_table]} if staged_table["rows"] else None

        if dates and self._commits.update(prepare_commit):
            while to_compact := _select_tables_to_compact(self._tables()):
                min_date, max_date = min(
                    table["first_day"] for table in to_compact
                ), max(table["last_day"] for table in to_compact)
                self._commits.replace_tables(
                    to_compact,
                    self._store(
                        self._commits.read(to_compact, PREDICTIONS.schema),
                        min_date,
                        max_date,
                    ),
                )

    def _store(self, df: DataFrame, min_date: date | str, max_date: date | str) -> dict:
        table = self._commits.new_table()
        stored_df = table.write_table(
            df.withColumn(DATE_COLUMN, _log_date())
            .hint("rebalance", DATE_COLUMN)
            .sortWithinPartitions(DATE_COLUMN)
        )
        return {
            "name": table.name,
            "rows": stored_df.count(),
            "first_day": str(min_date),
            "last_day": str(max_date),
        }


def open_log(job_folder: Folder, log_dir: str | None = None) -> PredictionLog:
    """Open the shared log in ``log_dir`` if given, otherwise the job's own log."""
    return PredictionLog(
        Folder(job_folder.spark, str(log_dir)) if log_dir else job_folder / "log"
    )


def read_predictions(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Read the current rows of the log in ``log_dir``, which must exist. Defaults to the ``predictions`` table."""
    if log_dir is None:
        return PREDICTIONS.read(spark, data_dir)
    return (
        PredictionLog(Folder(spark, str(log_dir)).require())
        .read()
        .select(*PREDICTIONS.columns)
    )


def _log_date() -> Column:
    return utc_date(col("created_at"))


def _filter_tables_by_date(tables: Sequence[dict], dates: Sequence[date]) -> list[dict]:
    return [
        table
        for table in tables
        if any(table["first_day"] <= str(day) <= table["last_day"] for day in dates)
    ]


def _select_tables_to_compact(tables: Sequence[dict]) -> list[dict]:
    """Return the tables in a full size tier, if any. Each row is rewritten once per tier it passes through."""
    size_tiers = defaultdict(list)
    for table in tables:
        size_tiers[int(math.log(table["rows"], TABLES_PER_COMPACTION))].append(table)
    return next(
        (tier for tier in size_tiers.values() if len(tier) >= TABLES_PER_COMPACTION), []
    )


def _violates_constraints() -> Column:
    return reduce(
        or_,
        [
            *(
                col(name).isNull()
                for name in PREDICTIONS.columns
                if name not in PREDICTIONS.optional
            ),
            ~col("predicted_label").isin(verdicts.GENUINE, verdicts.DECEPTIVE),
            ~col("user_feedback").isin(verdicts.CORRECT, verdicts.INCORRECT),
        ],
    )
