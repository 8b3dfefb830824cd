"""Token counts by source, language and tokenizer version, updated incrementally from change records.

The totals are additive, so each batch scans its own changes once and never rescans the corpus.
"""

import re
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, grouping_id, lit, when

from reviewlens.errors import InvalidInputError
from reviewlens.sources.commits import CommitLog
from reviewlens.sources.small_tables import create_local_dataframe
from reviewlens.sources.storage import Folder, materialize

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)
INVALID_TOTALS_CONDITION = (
    "invalid > 0 OR n_docs < 0 OR n_tokens < 0 OR n_docs = 0 AND n_tokens > 0"
)
INSERT, DELETE, REVISE = "insert", "delete", "revise"


def aggregate_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate changes into ``n_docs`` and ``n_tokens`` deltas per key, and count the ``invalid`` rows.

    Each change has the ``KEY_COLUMNS``, an ``action`` and ``n_tokens``. An insert adds a document and its tokens, and
    a delete subtracts them. A revision replaces ``previous_tokens`` (required only for revisions) with ``n_tokens``.
    Changing a document's key requires a delete and an insert. Unknown actions and negative counts are invalid.
    """

    def count_or_zero(name: str) -> Column:
        return coalesce(col(name).cast("long"), lit(0))

    has_previous = "previous_tokens" in changes.columns
    action = col("action")
    tokens = count_or_zero("n_tokens")
    previous = count_or_zero("previous_tokens") if has_previous else lit(0)
    sign = (
        when(action == INSERT, 1)
        .when(action == DELETE, -1)
        .when((action == REVISE) & lit(has_previous), 0)
    )
    return changes.groupBy(
        *(col(name).cast("string").alias(name) for name in KEY_COLUMNS)
    ).agg(
        F.sum(sign).alias("n_docs"),
        F.sum(when(action == REVISE, tokens - previous).otherwise(sign * tokens)).alias(
            "n_tokens"
        ),
        count_if(sign.isNull() | (tokens < 0) | (previous < 0)).alias("invalid"),
    )


@dataclass(frozen=True)
class TokenLedger:
    """Running totals stored in a folder. Each commit records the new totals and the ids of all applied batches.

    Null is a valid key value, and null counts are treated as 0. Commits are idempotent per batch; rows within a
    batch are not deduplicated. Extra columns are ignored, and an empty batch leaves the totals unchanged.
    """

    folder: Folder

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per key, omitting keys whose documents have all been deleted."""
        return self._totals(CommitLog(self.folder).latest())

    def rollup(self) -> DataFrame:
        """Return totals per tokenizer version at each ``level``: source and language, source, language, and overall."""
        version = col("tokenizer_version")
        source = col("source")
        lang = col("lang")
        levels = {
            "source_lang": [source, lang],
            "source": [source],
            "lang": [lang],
            "all": [],
        }
        level = lit(list(levels))[grouping_id()].alias("level")
        grouped = self.totals().groupingSets(
            [[version, *keys] for keys in levels.values()], version, source, lang
        )
        return grouped.agg(
            level, F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )

    def commit(self, changes: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of changes (see ``aggregate_deltas``) and return True, or False if its id was already applied.

        Suitable for ``foreachBatch``: consecutive numeric ids are stored as one range, so commit metadata does not
        grow as a stream runs. The commit is atomic, even if the job is interrupted or another job commits
        concurrently. The batch is rejected if a change is invalid or the totals would become negative or inconsistent.
        """
        commit_log, deltas = CommitLog(self.folder), None

        def apply_batch(state: dict) -> dict | None:
            nonlocal deltas
            if (applied_batches := _with_batch(state, str(batch_id))) is None:
                return None
            deltas = deltas or materialize(aggregate_deltas(changes))
            totals = materialize(
                deltas.unionByName(self._totals(state), allowMissingColumns=True)
                .groupBy(*KEY_COLUMNS)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("n_docs", "n_tokens", "invalid")
                    )
                )
            )
            if invalid_row := totals.filter(INVALID_TOTALS_CONDITION).first():
                raise InvalidInputError(
                    f"batch {batch_id} is invalid or leads to impossible totals: {invalid_row.asDict()}"
                )
            table = commit_log.new_table()
            table.write_table(
                totals.filter("n_docs > 0").drop("invalid").hint("rebalance")
            )
            return {"totals": table.name, **applied_batches}

        return commit_log.update(apply_batch)

    def _totals(self, state: dict) -> DataFrame:
        if "totals" not in state:
            return create_local_dataframe(self.folder.spark, [], TOTALS_SCHEMA)
        return CommitLog(self.folder).table(state["totals"]).read_table(TOTALS_SCHEMA)


def _with_batch(state: dict, batch_id: str) -> dict | None:
    """Return the state's named ``batches`` and numeric id ``ranges`` with this id added, or None if already present."""
    names = state.get("batches", [])
    ranges = state.get("ranges", [])
    if batch_id in names:
        return None
    if not re.fullmatch("0|[1-9][0-9]*", batch_id):
        return {"batches": [*names, batch_id], "ranges": ranges}

    numeric_id = int(batch_id)
    if any(first <= numeric_id <= last for first, last in ranges):
        return None
    adjacent = [
        [first, last] for first, last in ranges if numeric_id in (first - 1, last + 1)
    ]
    bounds = [numeric_id, *chain.from_iterable(adjacent)]
    other_ranges = [span for span in ranges if span not in adjacent]
    return {
        "batches": names,
        "ranges": sorted([*other_ranges, [min(bounds), max(bounds)]]),
    }
