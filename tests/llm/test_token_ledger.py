from functools import partial

import pytest

from reviewlens.errors import InvalidInputError
from reviewlens.llm.token_ledger import TokenLedger
from reviewlens.session import run_concurrently
from reviewlens.sources.commits import CommitLog
from reviewlens.sources.small_tables import create_local_dataframe
from reviewlens.sources.storage import Folder
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "source string, lang string, tokenizer_version string, action string, n_tokens long, previous_tokens long"
WEB = ("web", "en", "v1")
BOOKS = ("books", "en", "v1")
UNKNOWN = (None, None, None)


@pytest.fixture
def ledger(spark, out):
    return TokenLedger(Folder(spark, str(out)))


def commit(ledger, batch_id, *changes):
    rows = [(*key, action, *counts, None)[:6] for key, action, *counts in changes]
    return ledger.commit(
        with_conflicting_columns(
            create_local_dataframe(ledger.folder.spark, rows, SCHEMA)
        ),
        batch_id,
    )


def totals(ledger):
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def test_commit_aggregates_deltas_and_is_idempotent(ledger):
    assert totals(ledger) == {}
    first_batch = [
        (WEB, "insert", 10),
        (WEB, "insert", 10),
        (BOOKS, "insert", 2**40),
        (UNKNOWN, "insert", None),
    ]
    assert commit(ledger, "load", *first_batch)
    assert totals(ledger) == {WEB: (2, 20), BOOKS: (1, 2**40), UNKNOWN: (1, 0)}
    rollup = {row[:4]: row[4:] for row in ledger.rollup().collect()}
    assert (
        rollup["v1", None, None, "all"]
        == rollup["v1", None, "en", "lang"]
        == (3, 2**40 + 20)
    )
    assert rollup["v1", "web", None, "source"] == (2, 20)
    assert rollup[None, None, None, "source_lang"] == (1, 0)

    assert commit(
        ledger,
        2,
        (WEB, "revise", 7, 10),
        (BOOKS, "delete", 2**40),
        (UNKNOWN, "revise", 4, None),
    )
    assert commit(ledger, "empty")
    assert not commit(ledger, "load", *first_batch)
    assert totals(ledger) == {WEB: (2, 17), UNKNOWN: (1, 4)}


@pytest.mark.parametrize(
    "change",
    [("upsert", 1), (None, 1), ("insert", -1), ("delete", 1), ("revise", 5, 1)],
)
def test_invalid_batch_is_rejected_atomically(ledger, change):
    with pytest.raises(InvalidInputError):
        commit(ledger, 1, (WEB, "insert", 3), (BOOKS, *change))
    assert totals(ledger) == {}


def test_batch_can_be_retried_after_failure_before_commit(ledger, monkeypatch):
    def failing_claim(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "claim", failing_claim)
        commit(ledger, 1, (WEB, "insert", 3))
    assert commit(ledger, 1, (WEB, "insert", 3))
    assert totals(ledger) == {WEB: (1, 3)}


def test_concurrent_writers_apply_each_batch_exactly_once(spark, ledger):
    applied = run_concurrently(
        spark,
        [
            partial(commit, ledger, size, (WEB, "insert", size))
            for size in (1, 10, 10, 100)
        ],
    )
    assert sum(applied) == 3
    assert totals(ledger) == {WEB: (3, 111)}


def test_out_of_order_batch_ids_merge_into_one_range(ledger):
    applied = [
        commit(ledger, batch_id, (WEB, "insert", 1))
        for batch_id in (2, 0, "2", 1, 0, 1, 2)
    ]
    assert applied == [True, True, False, True, False, False, False]
    assert totals(ledger) == {WEB: (3, 3)}
    state = CommitLog(ledger.folder).latest()
    assert (state["batches"], state["ranges"]) == ([], [[0, 2]])


def test_replayed_micro_batches_are_counted_once(spark, ledger, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for size in (3, 40):
        create_local_dataframe(spark, [(*WEB, "insert", size, None)], SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(input_dir)
    changes = (
        spark.readStream.schema(SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    for checkpoint in ("first", "second"):
        writer = changes.writeStream.foreachBatch(ledger.commit).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=str(tmp_path / checkpoint)).awaitTermination()
        assert totals(ledger) == {WEB: (2, 43)}
