"""Top-N rankings, running totals and quantiles for groups that are too large to sort in one task.

There are only a few datasets and models, so a window partitioned by those keys alone would send a
large fraction of all rows to a single executor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from reviewlens.sources.storage import materialize

PRESELECTION_SHARDS = 256
SLICE = "slice"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, item: str
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``, prefiltering within hash shards of column ``item``."""

    def take_top_n(candidates_df: DataFrame, *partition_keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by))
        return candidates_df.withColumn("rank", rank).filter(col("rank") <= n)

    sharded_df = df.withColumn("shard", pmod(xxhash64(item), lit(PRESELECTION_SHARDS)))
    return take_top_n(take_top_n(sharded_df, *keys, "shard"), *keys).drop("shard")


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Range-partition the rows into slices of similar size and add the ordered partition ID as ``slice``."""
    return df.repartitionByRange(*keys, order_by).withColumn(
        SLICE, spark_partition_id()
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``running_<column>``, which includes the current row, and the group's ``total_<column>``.

    Running totals are computed within each slice, then offset by the totals of the preceding slices.
    ``order_by`` must be unique within a group, and keys must not be null.
    """
    sliced_df = materialize(assign_range_slices(df, keys, order_by))
    by_group = Window.partitionBy(*keys)
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            SLICE,
            *(
                (F.sum(name).over(by_group.orderBy(SLICE)) - col(name)).alias(
                    f"before_{name}"
                )
                for name in columns
            ),
            *(F.sum(name).over(by_group).alias(f"total_{name}") for name in columns),
        )
    )
    by_slice = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets_df, [*keys, SLICE])
        .withColumns(
            {
                f"running_{name}": col(f"before_{name}") + F.sum(name).over(by_slice)
                for name in columns
            }
        )
        .drop(SLICE, *(f"before_{name}" for name in columns))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, num_bins: int
) -> DataFrame:
    """Compute the exact ``quantiles`` that divide each group into ``num_bins`` bins.

    For k from 1 to ``num_bins - 1``, quantile k is the smallest value that covers ``k / num_bins`` of the rows.
    Unlike a sketch, the result does not depend on how the rows are partitioned.
    """
    counts_df = with_running_totals(
        df.groupBy(*keys, value_column).count(), keys, col(value_column), ["count"]
    )

    def count_quantiles_reached(row_count_sql: str) -> Column:
        return least(
            expr(f"({row_count_sql}) * {num_bins} div total_count"), lit(num_bins - 1)
        ).cast("int")

    repeat_count = count_quantiles_reached("running_count") - count_quantiles_reached(
        "running_count - count"
    )
    return (
        counts_df.select(
            *keys, explode(array_repeat(value_column, repeat_count)).alias(value_column)
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(value_column)).alias("quantiles"))
    )
