"""Verdict summaries. Each is a plain aggregate, so tasks partially aggregate their rows before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    call_function,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from reviewlens.functions import verdicts
from reviewlens.functions.times import utc_date
from reviewlens.functions.verdicts import DECEPTIVE

BIN_WIDTH = 10


def verdict_aggregates(count_type: str = "bigint") -> list[Column]:
    """Return aggregates over ``verdict`` and ``probability``: review counts, mean trust and the product verdict."""
    total = F.count("*")
    deceptive = count_if(col("verdict") == DECEPTIVE)
    return [
        total.cast(count_type).alias("reviews"),
        deceptive.cast(count_type).alias("deceptive"),
        (total - deceptive).cast(count_type).alias("genuine"),
        try_divide(100 * deceptive, total).alias("pct_deceptive"),
        avg(verdicts.raw_trust_score(col("probability"))).alias("avg_trust"),
        verdicts.product_verdict(deceptive, total).alias("product_verdict"),
    ]


def usage_aggregates() -> list[Column]:
    """Return the dashboard's aggregate expressions over the prediction log."""
    total = F.count("*")
    deceptive = count_if(col("predicted_label") == DECEPTIVE)
    # Use integer arithmetic so the percentage always rounds half up to one decimal place.
    pct_tenths = call_function(
        "div", 2000 * deceptive + total, 2 * greatest(total, lit(1))
    )
    return [
        total.alias("total"),
        deceptive.alias("deceptive"),
        (total - deceptive).alias("genuine"),
        (pct_tenths / 10).alias("pct_deceptive"),
        F.count("user_feedback").alias("with_feedback"),
    ]


def score_histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count scores in ten percentage bins per group, including empty bins. Out-of-range scores are clamped."""
    edges = range(0, 100, BIN_WIDTH)
    score_bin = least(
        greatest(floor(col(column) * len(edges)) * BIN_WIDTH, lit(0)), lit(edges[-1])
    )

    def aggregate_bin(bin_start: int) -> Column:
        count = count_if(col("own_bin") == bin_start)
        share = try_divide(count, F.count("*"))
        return struct(
            lit(bin_start).alias("bin_start"),
            count.alias("predictions"),
            share.alias("share"),
        )

    bins_df = (
        df.withColumn("own_bin", score_bin)
        .groupBy(*keys)
        .agg(array(*map(aggregate_bin, edges)).alias("bins"))
    )
    return bins_df.select(*keys, inline("bins"))


def get_latest_predictions(log_df: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` predictions with their ``rank``.

    The cutoff is computed from the timestamp column alone, so predicate pushdown skips reading text from
    older Parquet row groups. Each task keeps only its own top ``n`` rows, avoiding a full sort of the log.
    """
    timestamps_df = log_df.select(unix_micros("created_at").alias("micros"))
    cutoff = (
        timestamps_df.orderBy(desc("micros")).limit(n).agg(F.min("micros")).first()[0]
    )
    order_by = [desc("created_at"), asc("id")]
    latest_df = (
        log_df.filter(col("created_at") >= timestamp_micros(lit(cutoff)))
        .orderBy(*order_by)
        .limit(n)
    )
    return latest_df.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def daily_log_counts(
    log_df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Count predictions, distinct IDs, deceptive verdicts and text characters per UTC day and ``keys``."""
    return log_df.groupBy(utc_date(col("created_at")).alias("log_date"), *keys).agg(
        F.count("*").alias("predictions"),
        count_distinct("id").alias("distinct_ids"),
        count_if(col("predicted_label") == DECEPTIVE).alias("deceptive"),
        *extra_aggregates,
        F.sum(length("review_text")).alias("text_chars"),
    )
