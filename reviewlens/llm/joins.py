"""Skew-resistant joins for tables with hot keys. They run entirely on the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reviewlens.operators.skew import MAX_HOT_KEYS, MAX_SALTS, ROWS_PER_SALT

MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Count a persisted, narrow DataFrame and add a broadcast hint if it is small; else leave it to a shuffle join."""
    return broadcast(df) if df.count() <= (limit or MAX_BROADCAST_ROWS) else df


def salted_join(
    rows: DataFrame,
    group_stats: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to the persisted ``group_stats``, which has one row per join key and the group's ``size``.

    Rows with hot keys are salted by hashing ``salt_columns``, and only those keys' stats are replicated.
    Groups outside the ``MAX_HOT_KEYS`` largest are not salted, as each holds a tiny fraction of the rows.
    """
    hot_keys = (
        group_stats.filter(col("size") > rows_per_salt)
        .orderBy(desc("size"), *join_keys)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = hot_keys.select(
        *join_keys,
        least(ceil(col("size") / rows_per_salt), lit(MAX_SALTS)).alias("salts"),
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(broadcast(salt_counts), list(join_keys), "left").fillna(
            1, ["salts"]
        )

    salted = with_salt_counts(rows).select(
        *rows.columns, pmod(xxhash64(*salt_columns), "salts").alias("salt")
    )
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    replicated = with_salt_counts(group_stats).select(
        *group_stats.columns, all_salts.alias("salt")
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")


def exclude_ids(
    docs: DataFrame, ids: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Anti-join ``docs`` against the persisted ``ids.doc_id`` column. Rows with a null id are kept."""
    excluded_ids = broadcast_if_small(ids.select(col("doc_id").alias(id_column)))
    return docs.join(
        excluded_ids, docs[id_column] == excluded_ids[id_column], "left_anti"
    )
