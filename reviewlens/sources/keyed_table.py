"""A persistent table that supports upserts and exposes the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from reviewlens.sources.commits import CommitLog
from reviewlens.sources.small_tables import to_struct_type
from reviewlens.sources.storage import Folder

REVISION = "revision"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each upsert writes only the changed rows, so its cost is independent of table size.

    Reads deduplicate by key, keeping the row with the greatest ``newest_by`` values and breaking ties by the
    latest write, so upserts are idempotent. After ``compact_after`` upserts the latest rows are compacted
    into a snapshot, which bounds read cost. Concurrent writers are supported.
    """

    folder: Folder
    schema: StructType | str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    compact_after: int = 50

    def upsert(self, updates: DataFrame) -> None:
        commits = CommitLog(self.folder)
        revision = max((table[REVISION] for table in self._tables()), default=0) + 1
        df = updates.to(to_struct_type(self.schema).toNullable()).withColumn(
            REVISION, lit(revision).cast("long")
        )
        new_entry = self._store(df, revision)
        commits.update(lambda state: {"tables": [*state.get("tables", []), new_entry]})
        if len(tables := self._tables()) > self.compact_after:
            commits.replace_tables(
                tables,
                self._store(
                    self._current(tables), max(table[REVISION] for table in tables)
                ),
            )

    def read(self) -> DataFrame:
        return self._current(self._tables()).drop(REVISION)

    def _tables(self) -> list[dict]:
        return CommitLog(self.folder).latest().get("tables", [])

    def _store(self, df: DataFrame, revision: int) -> dict:
        table_dir = CommitLog(self.folder).new_table()
        table_dir.write_table(df)
        return {"name": table_dir.name, REVISION: revision}

    def _current(self, tables: Sequence[dict]) -> DataFrame:
        schema = StructType(list(to_struct_type(self.schema))).add(REVISION, "long")
        value_struct = struct(*(name for name in schema.names if name not in self.keys))
        return (
            CommitLog(self.folder)
            .read(tables, schema)
            .groupBy(*self.keys)
            .agg(
                max_by(value_struct, struct(*self.newest_by, REVISION)).alias("current")
            )
            .select(*self.keys, "current.*")
            .select(*schema.names)
        )
