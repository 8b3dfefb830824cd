"""Mitigate data skew when a few hot keys account for a large fraction of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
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

from reviewlens.session import get_shuffle_partitions
from reviewlens.sources.small_tables import broadcast_if_small

ROWS_PER_SALT = 20_000
MAX_SALTS = 8192
MAX_HOT_KEYS = 10_000


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition evenly by a high-cardinality key, before work that costs far more than the shuffle.

    The partition count is explicit because Spark would otherwise coalesce partitions based on size alone.
    """
    spark = df.sparkSession
    return df.repartition(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism), *keys
    )


def attach(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, salting hot keys to avoid skew.

    Rows with the most frequent keys, including null, are salted by ``row_id``, and only the lookup
    rows for those keys are replicated. All other keys are joined as usual.
    """
    key_hash = xxhash64(*join_keys).alias("key_hash")
    hot_keys_df = broadcast_if_small(
        df.groupBy(key_hash)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
        .select(
            "key_hash",
            least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS)).alias("salts"),
        )
    )

    def with_salt_counts(side_df: DataFrame) -> DataFrame:
        return (
            side_df.select("*", key_hash)
            .join(hot_keys_df, "key_hash", "left")
            .fillna(1, ["salts"])
        )

    salted_df = with_salt_counts(df).select(
        *df.columns, pmod(xxhash64(row_id), "salts").alias("salt")
    )
    salt_values = explode(sequence(lit(0), col("salts") - 1))
    replicated_df = with_salt_counts(lookup_df).select(
        *lookup_df.columns, salt_values.alias("salt")
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], "left").drop("salt")
