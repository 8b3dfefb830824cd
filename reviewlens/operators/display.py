"""Format scored reviews for display and download."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring, when

from reviewlens.functions import text, verdicts

PREVIEW_LENGTH = 110


def format_results(
    scored: DataFrame, leading_cols: Sequence[Column | str]
) -> DataFrame:
    """Select ``leading_cols``, then stars, verified mark, preview, verdict and scores. Internal columns are dropped."""
    deceptive_pct = verdicts.deceptive_pct(col("probability"))
    confidence = when(col("verdict") == verdicts.DECEPTIVE, deceptive_pct).otherwise(
        col("trust_score")
    )
    return scored.select(
        *leading_cols,
        verdicts.stars(col("rating")).alias("stars"),
        verdicts.verified_mark(col("verified_purchase")).alias("verified_mark"),
        verdicts.with_ellipsis(
            text.strip(substring("review_text", 1, PREVIEW_LENGTH))
        ).alias("preview"),
        "verdict",
        "trust_score",
        deceptive_pct.alias("deceptive_pct"),
        confidence.alias("confidence_pct"),
    )


def format_scraped_results(scored: DataFrame) -> DataFrame:
    """Apply ``format_results`` to scraped reviews, adding reviewer and heading columns."""
    default_heading = concat(lit("Review "), col("review_no").cast("string"))
    heading = (
        when(col("title") != "", col("title"))
        .otherwise(default_heading)
        .alias("heading")
    )
    return format_results(
        scored,
        ["request_id", "review_no", col("reviewer_name").alias("reviewer"), heading],
    )
