"""Test CSV upload processing against the standard library's CSV reader."""

import csv
import io
import random

import pytest

from reviewlens.errors import InvalidInputError, MissingInputError
from reviewlens.plans.uploads import (
    bulk_csv_screening,
    screened_upload_download,
    upload_result_table,
    upload_rows,
    upload_score_histogram,
    upload_summary,
    upload_validation,
)
from reviewlens.sources.prediction_log import PredictionLog
from reviewlens.sources.storage import Folder
from reviewlens.streaming.screening import stream_upload_screening
from tests.support import odd_rows
from tests.support.plain_intake import parse_upload, parse_upload_reviews
from tests.support.plain_models import ReferenceScorer, displayed, histogram, summary
from tests.support.tables import (
    FIRST_VERSION,
    assert_same_rows,
    group,
    select_columns,
    read_rows,
    collect_rows,
    read_parquet_rows,
    write_tables,
)


def expected_validation(data_dir):
    rows = []
    for upload in read_rows(data_dir, "csv_uploads"):
        status, header, records = parse_upload(upload["content"])
        counts = {
            "header_fields": header and len(header),
            "records": header and len(records),
        }
        rows.append({"upload_id": upload["upload_id"], "status": status, **counts})
    return rows


def expected_records(data_dir):
    return [
        review
        for upload in read_rows(data_dir, "csv_uploads")
        for review in parse_upload_reviews(upload)
    ]


def expected_verdicts(data_dir):
    scorer = ReferenceScorer(data_dir)
    uploads = filter(scorer.has, read_rows(data_dir, "csv_uploads"))
    return [
        scorer.screen(upload, review)
        for upload in uploads
        for review in parse_upload_reviews(upload)
    ]


def test_validation_and_quarantine(spark, data_dir, out):
    expected = expected_validation(data_dir)
    assert_same_rows(collect_rows(upload_validation(spark, data_dir, out)), expected)
    reasons = {
        row["upload_id"]: row["reason"]
        for row in read_parquet_rows(out / FIRST_VERSION / "quarantine")
    }
    assert reasons == {
        row["upload_id"]: row["status"] for row in expected if row["status"] != "ok"
    }


def test_records(spark, data_dir):
    assert_same_rows(
        collect_rows(upload_rows(spark, data_dir)), expected_records(data_dir)
    )


def test_fuzzed_csv_parsing_matches_standard_library(spark, tmp_path):
    # Generate synthetic, deliberately malformed CSV files.
    rng = random.Random(7)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "a", "b c", " ", "4", "👍", "\\"]
    contents = [
        "review_text,rating,x\n" + "".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    template = odd_rows.csv_uploads()[0]
    uploads = [
        template | {"upload_id": index, "content": content}
        for index, content in enumerate(contents)
    ]
    data_dir = write_tables(tmp_path, csv_uploads=uploads)
    assert_same_rows(
        collect_rows(upload_validation(spark, data_dir)), expected_validation(data_dir)
    )
    assert_same_rows(
        collect_rows(upload_rows(spark, data_dir)), expected_records(data_dir)
    )


def test_summary(spark, data_dir):
    by_upload = group(expected_verdicts(data_dir), "upload_id")
    expected = [
        {"upload_id": upload_id, **summary(rows)}
        for upload_id, rows in by_upload.items()
    ]
    assert_same_rows(collect_rows(upload_summary(spark, data_dir)), expected)


def test_histogram(spark, data_dir):
    expected = histogram(expected_verdicts(data_dir), "upload_id")
    assert_same_rows(collect_rows(upload_score_histogram(spark, data_dir)), expected)


def test_result_table(spark, data_dir):
    result = upload_result_table(spark, data_dir)
    assert_same_rows(
        collect_rows(result),
        select_columns(map(displayed, expected_verdicts(data_dir)), *result.columns),
    )


def test_bulk_screening_returns_and_exports_every_record(spark, data_dir, out):
    result = bulk_csv_screening(spark, data_dir, out)
    expected = expected_verdicts(data_dir)
    assert_same_rows(collect_rows(result), select_columns(expected, *result.columns))

    run_dir = out / FIRST_VERSION
    contents = {
        upload["upload_id"]: upload["content"]
        for upload in read_rows(data_dir, "csv_uploads")
    }
    exports = {
        int(path.name.partition("-")[0]): path.read_bytes().decode()
        for path in run_dir.glob("exports/*.csv")
    }
    for upload_id, verdicts in group(expected, "upload_id").items():
        _, header, records = parse_upload(contents[upload_id])
        reader = csv.reader(io.StringIO(exports[upload_id], newline=""))
        assert next(reader) == [
            *header,
            "verdict",
            "trust_score",
            "deceptive_probability_%",
        ]
        for exported_row, record, row in zip(reader, records, verdicts, strict=True):
            padded = record + [""] * (len(header) - len(record))
            assert exported_row == [
                *padded,
                row["verdict"],
                str(row["trust_score"]),
                str(row["deceptive_pct"]),
            ]
    assert len(read_parquet_rows(run_dir / "previews")) == sum(
        row["record_no"] <= 5 for row in expected
    )
    assert len(read_parquet_rows(run_dir / "summaries")) + len(
        read_parquet_rows(run_dir / "quarantine")
    ) == len(contents)


def test_downloads_contain_original_fields_and_verdicts(spark, data_dir, out):
    contents = {
        upload["upload_id"]: upload["content"]
        for upload in read_rows(data_dir, "csv_uploads")
    }
    downloads = group(
        collect_rows(
            screened_upload_download(spark, data_dir, out).orderBy("record_no")
        ),
        "upload_id",
    )
    assert len(list(out.glob(f"{FIRST_VERSION}/*.csv"))) == len(downloads)
    for upload_id, verdicts in group(expected_verdicts(data_dir), "upload_id").items():
        _, header, records = parse_upload(contents[upload_id])
        expected = [[*header, "verdict", "trust_score", "deceptive_probability_%"]]
        for record, row in zip(records, verdicts, strict=True):
            verdict_fields = [
                row["verdict"],
                f"{row['trust_score']:.1f}",
                f"{row['deceptive_pct']:.1f}",
            ]
            expected.append(
                record + [""] * (len(header) - len(record)) + verdict_fields
            )
        assert [
            (row["record_no"], row["cells"]) for row in downloads.pop(upload_id)
        ] == list(enumerate(expected))
    assert not downloads


def test_large_upload_exports_single_file_and_overwrites_existing_verdicts(
    spark, tmp_path, out
):
    content = "verdict,review_text,verdict\n" + "".join(
        f"old,miracle {i},kept\n" for i in range(12_000)
    )
    large_upload = odd_rows.csv_uploads()[0] | {
        "upload_id": 99,
        "file_name": "../my file?.CSV",
        "content": content,
    }
    data_dir = write_tables(
        tmp_path,
        csv_uploads=[*odd_rows.csv_uploads(), large_upload],
        **odd_rows.deployed_models(),
    )
    screened_upload_download(spark, data_dir, out, upload_id=99)
    (path,) = out.glob("*/*.csv")
    header, *records = csv.reader(io.StringIO(path.read_text()))
    assert path.name == "99-_my_file_.csv"
    assert header == [
        "verdict",
        "review_text",
        "verdict",
        "trust_score",
        "deceptive_probability_%",
    ]
    assert [record[:3] for record in records] == [
        ["Deceptive", f"miracle {i}", "kept"] for i in range(12_000)
    ]

    with pytest.raises(MissingInputError, match="no upload 1000"):
        screened_upload_download(spark, data_dir, out, upload_id=1000)
    for upload_id, reason in {4: "no_model", 9: "unreadable"}.items():
        with pytest.raises(InvalidInputError, match=reason):
            screened_upload_download(spark, data_dir, out, upload_id=upload_id)


def test_incremental_run_screens_exports_and_logs_only_new_uploads(
    spark, tmp_path, out
):
    uploads = odd_rows.csv_uploads()
    models = odd_rows.deployed_models()
    # The second upload requires a random forest model, which is unavailable in the first run.
    initial_dir = write_tables(
        tmp_path / "early", csv_uploads=uploads[:2], **models | {"saved_trees": []}
    )
    assert {
        row.upload_id for row in bulk_csv_screening(spark, initial_dir, out).collect()
    } == {0}
    data_dir = write_tables(tmp_path / "late", csv_uploads=uploads, **models)
    bulk_csv_screening(spark, data_dir, out)
    result = bulk_csv_screening(spark, data_dir, out)

    expected = expected_verdicts(data_dir)
    assert_same_rows(collect_rows(result), select_columns(expected, *result.columns))
    exported_ids = [
        int(path.name.partition("-")[0]) for path in out.glob("version=*/exports/*.csv")
    ]
    assert sorted(exported_ids) == sorted(group(expected, "upload_id"))
    (export_path,) = out.glob("version=*/exports/7-reviews.csv")
    assert len(list(csv.DictReader(io.StringIO(export_path.read_text())))) == 300
    log_rows = collect_rows(PredictionLog(Folder(spark, str(out / "log"))).read())
    assert len(log_rows) == len({row["id"] for row in log_rows}) == len(expected)
    assert {row["source"] for row in log_rows} == {"csv_upload"}


def test_stream_records_status_for_every_upload(spark, data_dir, out):
    verdicts = group(expected_verdicts(data_dir), "upload_id")
    expected = []
    for row in expected_validation(data_dir):
        scored_rows = verdicts.get(row["upload_id"])
        metrics = (
            summary(scored_rows)
            if scored_rows
            else dict.fromkeys(["reviews", "deceptive", "avg_trust"])
        )
        expected.append(
            row
            | metrics
            | (
                {"status": "no_model"}
                if row["status"] == "ok" and not scored_rows
                else {}
            )
        )
    result = stream_upload_screening(spark, data_dir, out)
    assert_same_rows(collect_rows(result), select_columns(expected, *result.columns))
    batches = list(out.glob("uploads/version=*"))
    assert len(batches) > 1
    assert sum(len(read_parquet_rows(batch / "records")) for batch in batches) == sum(
        map(len, verdicts.values())
    )
    assert sum(
        len(read_parquet_rows(batch / "quarantine")) for batch in batches
    ) == len(expected) - len(verdicts)
