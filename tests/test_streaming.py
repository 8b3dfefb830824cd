"""Tests that final streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import timedelta

import pytest

from reviewlens.errors import InvalidInputError
from reviewlens.sources.deployed_models import load_deployed_models
from reviewlens.streaming import feedback, log, screening
from reviewlens.streaming.log_sql import STREAM_DAILY_STATISTICS
from tests.support import odd_rows
from tests.support.tables import (
    append_table_file,
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    write_tables,
)

STREAMS = [
    (screening.stream_submission_scoring, ["submissions"]),
    (screening.stream_product_verdicts, ["reviews"]),
    (screening.stream_upload_screening, ["csv_uploads"]),
    (screening.stream_page_reviews, ["fetched_pages"]),
    (log.stream_log_append, ["submissions"]),
    (log.stream_daily_statistics, ["predictions"]),
    (feedback.stream_feedback_resolution, ["feedback_events"]),
    (feedback.stream_training_labels, ["predictions", "feedback_events"]),
]


def delete_last_checkpoint_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a failure just after a micro-batch's output was written."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed"), STREAMS, ids=[job.__name__ for job, _ in STREAMS]
)
def test_stream_resumes_from_checkpoint_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, out, job, streamed
):
    tables = odd_rows.build_edge_case_tables()
    stream_inputs = {
        name: random.Random(5).sample(tables[name], len(tables.pop(name)))
        for name in streamed
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    for name, rows in stream_inputs.items():
        append_table_file(data_dir, name, rows[::2])
    job(spark, data_dir, out)
    delete_last_checkpoint_commit(out)
    for name, rows in stream_inputs.items():
        append_table_file(data_dir, name, rows[1::2])
    assert_same_rows(
        collect_rows(job(spark, data_dir, out)), collect_rows(job(spark, odd_dir))
    )


def test_only_newer_fetch_replaces_page_reviews(spark, tmp_path, out):
    def ingest_fetch(fetch_id, minute, status, num_reviews):
        fetched_at = odd_rows.MONDAY + timedelta(minutes=minute)
        fetch = {
            "fetch_id": fetch_id,
            "request_id": 1,
            "page_number": 1,
            "fetched_at": fetched_at,
        }
        append_table_file(
            tmp_path,
            "fetched_pages",
            [
                fetch
                | {
                    "http_status": status,
                    "html": odd_rows.make_simple_page(num_reviews),
                }
            ],
        )
        return [
            row.fetch_id
            for row in screening.stream_page_reviews(spark, tmp_path, out).collect()
        ]

    assert ingest_fetch(1, 5, 200, num_reviews=4) == [1] * 4
    assert ingest_fetch(2, 6, 200, num_reviews=2) == [2] * 2
    assert ingest_fetch(3, 1, 200, num_reviews=9) == [2] * 2
    assert ingest_fetch(4, 6, 503, num_reviews=9) == []
    quarantined = (
        spark.read.parquet(str(out / "quarantine" / "tables" / "*"))
        .select("fetch_id", "reason")
        .collect()
    )
    assert list(map(tuple, quarantined)) == [(4, "rate_limited")]


def test_invalid_rows_are_quarantined_or_flagged_with_reason(spark, odd_dir, tmp_path):
    feedback.stream_feedback_resolution(spark, odd_dir, tmp_path / "clicks")
    quarantined = spark.read.parquet(str(tmp_path / "clicks" / "quarantine")).collect()
    reasons = {row.feedback_id: row.reason for row in quarantined}
    assert reasons == {4: "bad_value", 6: "bad_value", 10: "no_id", 11: "no_id"}
    assert len(list((tmp_path / "clicks" / "latest_feedback").glob("tables/*"))) >= 3

    screening.stream_submission_scoring(spark, odd_dir, tmp_path / "verdicts")
    results = spark.read.parquet(str(tmp_path / "verdicts" / "results"))
    assert {row.status for row in results.collect()} == {"scored", "blank", "no_model"}


def test_overwritten_input_file_must_be_append_only(spark, odd_dir, tmp_path, out):
    rows = odd_rows.predictions()
    log.stream_daily_statistics(
        spark, write_tables(tmp_path, predictions=rows[::2]), out
    )
    updated_df = log.stream_daily_statistics(
        spark, write_tables(tmp_path, predictions=rows), out
    )
    assert_same_rows(
        collect_rows(updated_df), run_duckdb_query(odd_dir, STREAM_DAILY_STATISTICS)
    )
    with pytest.raises(InvalidInputError, match="lost or changed"):
        log.stream_daily_statistics(
            spark, write_tables(tmp_path, predictions=rows[1:]), out
        )


def test_training_label_state_store_excludes_review_text(spark, odd_dir, out):
    feedback.stream_training_labels(spark, odd_dir, out)
    state_df = spark.read.format("statestore").load(
        str(out / "checkpoints" / "training_labels")
    )
    assert "review_text" not in state_df.schema.simpleString()
