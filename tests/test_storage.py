"""Tests for input validation, versioned outputs, exports and the CLI."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewlens import cli
from reviewlens.errors import InvalidInputError, MissingInputError, SizeLimitError
from reviewlens.plans import behavior_signals, corpus, deployed, usage
from reviewlens.plans.corpus_sql import REVIEW_CSV_ROUND_TRIP
from reviewlens.plans.usage_sql import RECENT_PREDICTIONS
from reviewlens.session import run_concurrently
from reviewlens.sources.commits import CommitLog
from reviewlens.sources.keyed_table import KeyedTable
from reviewlens.sources.review_csv import read_review_csv
from reviewlens.sources.small_tables import (
    broadcast_if_small,
    collect_small,
    create_local_dataframe,
)
from reviewlens.sources.storage import Folder, resolve_job_folder, scratch_folder
from reviewlens.sources.versions import VersionedOutput
from tests.support import odd_rows
from tests.support.tables import (
    FIRST_VERSION,
    assert_same_rows,
    read_csv_rows,
    select_columns,
    collect_rows,
    run_duckdb_query,
    read_parquet_rows,
    write_tables,
)


def test_missing_table_or_required_column_raises(spark, tmp_path):
    tables = odd_rows.build_edge_case_tables()
    del tables["saved_trees"]
    with pytest.raises(MissingInputError, match="saved_trees"):
        deployed.threshold_analysis(
            spark, write_tables(tmp_path / "no_trees", **tables)
        )
    pq.write_table(
        pa.table({"review_id": [1], "dataset": ["retail"], "label": [1]}),
        tmp_path / "reviews.parquet",
    )
    with pytest.raises(InvalidInputError, match="review_text"):
        corpus.class_balance(spark, tmp_path)


def test_missing_optional_columns_use_defaults(spark, tmp_path):
    review = {
        "review_id": [1],
        "dataset": ["retail"],
        "review_text": ["ok"],
        "label": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(review), tmp_path / "reviews.parquet")
    row = behavior_signals.behavior_features(spark, tmp_path).first()
    assert (row.rating, row.verified_purchase, row.reviewer_review_count) == (5, 0, 1)


def test_only_committed_versions_are_visible(spark, out):
    versions = VersionedOutput(Folder(spark, str(out)))
    with pytest.raises(MissingInputError):
        versions.require_current()
    with versions.publish(note="first") as version:
        version.write_table(spark.range(2))
    with pytest.raises(RuntimeError), versions.publish() as version:
        version.write_table(spark.range(100))
        raise RuntimeError("stopped")
    assert versions.current() == versions.noted("first")
    with versions.publish() as version:
        version.write_table(spark.range(3))
    assert versions.current().name == "version=000003"
    assert versions.read_all("id bigint").count() == 5


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, out):
    schema = "name string, at int, value string"
    table = KeyedTable(
        Folder(spark, str(out)), schema, ["name"], newest_by=["at"], compact_after=2
    )
    assert table.read().collect() == []
    for row in [
        ("a", 5, "first"),
        ("b", 1, "kept"),
        ("a", 5, "revised"),
        ("a", 4, "late"),
        ("c", 1, None),
    ]:
        table.upsert(create_local_dataframe(spark, [row], schema))
    assert sorted(map(tuple, table.read().collect())) == [
        ("a", 5, "revised"),
        ("b", 1, "kept"),
        ("c", 1, None),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2


def test_collect_and_broadcast_respect_row_limits(spark):
    df = spark.range(11)
    with pytest.raises(SizeLimitError, match="more than 10 numbers"):
        collect_small(df, "numbers", limit=10)
    assert broadcast_if_small(df, limit=10) is df
    assert broadcast_if_small(df, limit=11).agg(F.sum("id")).first()[0] == 55


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir") in resolve_job_folder(spark, None).path
    )
    with scratch_folder(spark) as scratch:
        (scratch / "numbers").write_table(spark.range(3))
        assert spark.conf.get("spark.checkpoint.dir") in scratch.path
    assert not scratch.exists()


def test_second_csv_export_replaces_first(spark, odd_dir, tmp_path, out):
    corpus.review_csv_round_trip(
        spark, write_tables(tmp_path, reviews=odd_rows.generate_reviews("old", 5)), out
    )
    assert corpus.review_csv_round_trip(spark, odd_dir, out).count() == len(
        odd_rows.reviews()
    )
    current = VersionedOutput(Folder(spark, str(out))).require_current()
    assert "old" not in current.datasets()
    exported = {
        int(row["review_id"]): row["review_text"]
        for row in read_csv_rows(current.for_dataset("retail").path)
    }
    assert exported == {
        r["review_id"]: r["review_text"] or ""
        for r in odd_rows.reviews()
        if r["dataset"] == "retail"
    }


def test_concurrent_writers_get_distinct_versions_and_commits(spark, out):
    versions = VersionedOutput(Folder(spark, str(out)))
    commits = CommitLog(Folder(spark, str(out)))

    def publish_version():
        with versions.publish() as version:
            commits.update(lambda state: {"count": state.get("count", 0) + 1})
        return version.name

    assert (
        len(set(run_concurrently(spark, [publish_version] * 12)))
        == commits.latest()["count"]
        == 12
    )


def test_csv_round_trip_handles_fuzzed_text(spark, tmp_path):
    # Synthetic, deliberately malformed text.
    rng = random.Random(11)
    fragments = [
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        "\x85",
        "👍",
        "null",
        "\N{LINE SEPARATOR}",
    ]
    reviews = [
        {"review_id": review_id, "dataset": rng.choice(["retail", "", "50% [off]"])}
        | {
            name: "".join(rng.choices(fragments, k=rng.randint(0, 6)))
            for name in ("review_text", "product_id")
        }
        for review_id in range(5000)
    ]
    data_dir = write_tables(tmp_path, reviews=reviews)
    assert_same_rows(
        collect_rows(corpus.review_csv_round_trip(spark, data_dir)),
        run_duckdb_query(data_dir, REVIEW_CSV_ROUND_TRIP),
    )


def test_external_review_csv_columns_are_resolved_by_name(spark, tmp_path):
    files = {
        "good": "label,note,review_text,review_id\n1,x,N/A,7\n",
        "bad": "review_id,label\n1,0\n",
    }
    files["unnumbered"] = "review_text,label\nsame,0\nsame,0\n"
    for dataset, content in files.items():
        (tmp_path / f"dataset={dataset}").mkdir()
        (tmp_path / f"dataset={dataset}" / "reviews.csv").write_text(content)
    folder = Folder(spark, str(tmp_path))
    assert tuple(read_review_csv(folder, ["good"]).first()) == (
        7,
        "good",
        "N/A",
        *[None] * 6,
        1,
    )
    assert (
        read_review_csv(folder, ["good", "unnumbered"])
        .select("review_id")
        .dropna()
        .distinct()
        .count()
        == 3
    )
    with pytest.raises(InvalidInputError, match="review_text"):
        read_review_csv(folder, ["bad"])
    with pytest.raises(MissingInputError):
        read_review_csv(folder, ["absent"])


def test_stratified_split_quarantines_unlabelled_reviews(spark, odd_dir, out):
    split_df = corpus.stratified_split(spark, odd_dir, out)
    unlabelled = read_parquet_rows(out / FIRST_VERSION / "unlabelled")
    assert {row["label"] for row in unlabelled} == {None, -1}
    assert split_df.count() + len(unlabelled) == len(odd_rows.reviews())


def test_dashboard_publishes_all_three_outputs_in_one_version(spark, odd_dir, out):
    overview = usage.usage_dashboard(spark, odd_dir, out).first()
    version_dir = out / FIRST_VERSION
    assert int(read_csv_rows(version_dir / "overview")[0]["total"]) == overview.total
    recent = read_csv_rows(version_dir / "recent")
    assert tuple(recent[0]) == usage.RECENT_COLUMNS
    assert select_columns(recent, "id") == select_columns(
        run_duckdb_query(odd_dir, f"{RECENT_PREDICTIONS} ORDER BY rank"), "id"
    )
    assert recent[0]["created_at"] == "2024-06-24T00:00:00.000000Z"
    histogram = read_csv_rows(version_dir / "histogram")
    assert [int(row["bin_start"]) for row in histogram] == list(range(0, 100, 10))
    assert sum(int(row["predictions"]) for row in histogram) == 100


def test_dashboard_returns_zeros_for_empty_log(spark, tmp_path):
    assert tuple(
        usage.usage_dashboard(spark, write_tables(tmp_path, predictions=[])).first()
    ) == (0, 0, 0, 0, 0)


def test_cli_runs_job_and_reports_missing_input(
    spark, odd_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)
    cli.main(
        ["crawl_list", "--data-dir", odd_dir, "--result-dir", str(tmp_path / "result")]
    )
    assert read_parquet_rows(tmp_path / "result")
    with pytest.raises(SystemExit):
        cli.main(["crawl_list", "--data-dir", str(tmp_path)])
    assert "scrape_requests.parquet does not exist" in capsys.readouterr().err
