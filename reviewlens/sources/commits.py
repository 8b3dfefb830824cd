"""Commit log for concurrent table writes: data goes to uniquely named directories and becomes visible on commit."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reviewlens.sources.storage import Folder, read_parquet_folders

STATE_FILE = "state.json"


@dataclass(frozen=True)
class CommitLog:
    """Tracks a table's active directories as a small JSON state in ``commits/1``, ``commits/2``, ... under ``root``.

    Each commit stores the full state, so only one file is read regardless of the length of the history.
    """

    root: Folder

    def latest(self) -> dict:
        """Return the current state, or an empty dict before the first commit."""
        return self._state(self._last_number())

    def update(self, update_fn: Callable[[dict], dict | None]) -> bool:
        """Apply ``update_fn`` to the current state and commit the result unless it is None.

        Uses optimistic concurrency: if another writer commits first, ``update_fn`` is retried with that
        writer's state. Returns whether a commit was made.
        """
        while True:
            version = self._last_number()
            new_state = update_fn(self._state(version))
            if new_state is None:
                return False
            if self._commit(version + 1).claim({STATE_FILE: json.dumps(new_state)}):
                return True

    def replace_tables(self, old_tables: Sequence[dict], new_table: dict) -> None:
        """Replace ``tables`` entries with their compacted table, unless another writer has compacted them first."""

        def replace_entries(state: dict) -> dict | None:
            retained = [table for table in state["tables"] if table not in old_tables]
            return (
                {"tables": [*retained, new_table]}
                if len(retained) + len(old_tables) == len(state["tables"])
                else None
            )

        self.update(replace_entries)

    def new_table(self) -> Folder:
        return self.table(uuid.uuid4().hex)

    def table(self, name: str) -> Folder:
        return self.root / "tables" / name

    def read(self, tables: Sequence[dict], schema: StructType | str) -> DataFrame:
        """Read the given entries of a state's ``tables`` into one DataFrame. Each entry must have a ``name``."""
        return read_parquet_folders(
            self.root.spark, [self.table(table["name"]) for table in tables], schema
        )

    def _commit(self, version: int) -> Folder:
        return self.root / "commits" / str(version)

    def _state(self, version: int) -> dict:
        return (
            json.loads(self._commit(version).read_text(STATE_FILE)) if version else {}
        )

    def _last_number(self) -> int:
        """Find the latest commit version. Versions are contiguous, so exponential search avoids a directory listing."""
        low, high = 0, 1
        while self._commit(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._commit(mid).exists() else (low, mid)
        return low
