"""End-to-end tests for screening, feedback, reporting and retraining with a shared prediction log."""

from collections import Counter
from datetime import UTC

import pytest

from reviewlens.models.classifiers import ALL_MODELS
from reviewlens.plans import service
from reviewlens.plans.service import all_channel_logging, closed_feedback_loop
from reviewlens.plans.service_sql import CLOSED_FEEDBACK_LOOP
from reviewlens.plans.submissions_sql import SCORED_SUBMISSIONS
from reviewlens.plans.training import feedback_retraining
from tests.support.tables import (
    FIRST_VERSION,
    assert_same_rows,
    read_csv_rows,
    read_rows,
    collect_rows,
    run_duckdb_query,
    read_parquet_rows,
    write_tables,
)
from tests.test_products import expected_screening_results
from tests.test_uploads import expected_verdicts

SECOND_VERSION = "version=000002"
INCREMENTAL_TABLES = (
    "submissions",
    "predictions",
    "feedback_events",
    "submission_feedback",
)
STATIC_TABLES = ("reviews", "stop_words", "saved_models", "saved_terms", "saved_trees")


def expected_usage(data_dir):
    uploads = {
        upload["upload_id"]: upload for upload in read_rows(data_dir, "csv_uploads")
    }
    screened = [
        ("manual", row["submitted_at"], row)
        for row in run_duckdb_query(data_dir, SCORED_SUBMISSIONS)
    ]
    records = (
        uploads[record["upload_id"]] | record for record in expected_verdicts(data_dir)
    )
    screened += [("csv_upload", row["uploaded_at"], row) for row in records]
    reviews = (
        request | review
        for request in expected_screening_results(data_dir)
        for review in request["kept"]
    )
    screened += [("url_scrape", row["requested_at"], row) for row in reviews]
    column_map = dict(
        dataset="dataset_used",
        model_key="model_used",
        verdict="predicted_label",
        product_code="product_asin",
    )
    for row in read_rows(data_dir, "predictions"):
        screened.append(
            (
                row["source"],
                row["created_at"],
                row | {new: row[old] for new, old in column_map.items()},
            )
        )

    daily_groups = {}
    for source, timestamp, row in screened:
        daily_groups.setdefault(
            (
                timestamp.astimezone(UTC).date(),
                source,
                row["dataset"],
                row["model_key"],
            ),
            [],
        ).append(row)
    for key, rows in daily_groups.items():
        products = {row.get("product_code") for row in rows} - {None}
        deceptive_count = sum(row["verdict"] == "Deceptive" for row in rows)
        char_count = sum(len(row["review_text"][:2000]) for row in rows)
        yield *key, len(rows), len(rows), deceptive_count, len(products), char_count


def test_feedback_on_new_prediction_propagates_to_dashboard_and_retraining(
    spark, small_dir, tmp_path, out
):
    initial_tables = {
        name: read_rows(small_dir, name)[::2] for name in INCREMENTAL_TABLES
    }
    static_tables = {name: read_rows(small_dir, name) for name in STATIC_TABLES}
    closed_feedback_loop(
        spark,
        write_tables(tmp_path / "earlier", **initial_tables, **static_tables),
        out,
    )
    rows = collect_rows(closed_feedback_loop(spark, small_dir, out))
    assert_same_rows(rows, run_duckdb_query(small_dir, CLOSED_FEEDBACK_LOOP))

    labelled = [row for row in rows if row["label"] is not None]
    assert any(row["row_key"].startswith("s") for row in labelled)
    (overview,) = read_csv_rows(out / "dashboard" / SECOND_VERSION / "overview")
    assert (int(overview["total"]), int(overview["with_feedback"])) == (
        len(rows),
        len(labelled),
    )
    live_metrics = read_csv_rows(out / "live_quality" / SECOND_VERSION / "metrics")
    assert sum(
        int(row["judged"]) for row in live_metrics if row["metric"] == "accuracy"
    ) == len(labelled)
    quarantined = read_parquet_rows(
        out / "submission_feedback" / SECOND_VERSION / "quarantine"
    )
    assert "unknown_id" in {row["reason"] for row in quarantined}

    metrics = feedback_retraining(
        spark, small_dir, tmp_path / "retrained", ["dining"], out / "log"
    ).collect()
    assert {row.model for row in metrics} == set(ALL_MODELS)
    assert all(row.feedback_rows == len(labelled) and row.auc > 0.7 for row in metrics)
    assert all(
        row.f1 > 0.6 and row.auc > 0.8 for row in metrics if row.model == "hybrid_rf"
    )
    for version_dir in (
        tmp_path / "retrained" / FIRST_VERSION,
        out / "training" / SECOND_VERSION,
    ):
        feedback_rows = [
            row
            for row in read_parquet_rows(
                version_dir / "training_sets" / "dataset=dining"
            )
            if row["origin"] == "feedback"
        ]
        training_counts, logged_counts = (
            Counter((row["review_text"], row["label"]) for row in records)
            for records in (feedback_rows, labelled)
        )
        assert training_counts == logged_counts


def test_channels_share_log_and_failed_channel_can_be_rerun_independently(
    spark, data_dir, out, monkeypatch
):
    def log_then_fail(*args):
        service.bulk_csv_screening(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(service.CHANNELS, "csv_upload", log_then_fail)
        all_channel_logging(spark, data_dir, log_dir=out / "log")
    usage = all_channel_logging(spark, data_dir, out, channels=["csv_upload"]).collect()
    assert sorted(map(tuple, usage)) == sorted(expected_usage(data_dir))
    (overview,) = read_csv_rows(out / "dashboard" / FIRST_VERSION / "overview")
    assert int(overview["total"]) == sum(row.predictions for row in usage)
