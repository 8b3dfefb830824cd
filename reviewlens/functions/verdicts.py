"""Convert deception probabilities to verdicts and trust scores, and format results for display."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    repeat,
    when,
)

# Verdict labels and user feedback values.
GENUINE = "Genuine"
DECEPTIVE = "Deceptive"
CORRECT = "correct"
INCORRECT = "incorrect"

# Inclusive thresholds for flagging a review: the serving default, which users can override, and the evaluation value.
DEFAULT_THRESHOLD = 0.55
EVALUATION_THRESHOLD = 0.5

# The thresholds swept in reports, and the finer-grained ones that users can select.
SWEEP_THRESHOLDS = tuple(Decimal(percent).scaleb(-2) for percent in range(30, 81, 10))
USER_THRESHOLDS = tuple(Decimal(percent).scaleb(-2) for percent in range(30, 81, 5))

# Minimum scores for the high and moderate trust bands.
HIGH_TRUST_THRESHOLD = 70
MODERATE_TRUST_THRESHOLD = 40

# Symbols displayed in result tables.
STAR = "⭐"
VERIFIED_MARK = "✓"
UNVERIFIED_MARK = "—"
ELLIPSIS = "…"


def round_half_up(value: Column, digits: int) -> Column:
    scale = 10.0**digits
    return floor(value * scale + 0.5) / scale


def clamp_probability(score: Column) -> Column:
    """Cast a stored score to double and clamp it to [0, 1]. Null and NaN become 0."""
    numeric_score = nanvl(score.cast("double"), lit(0.0))
    return least(greatest(numeric_score, lit(0.0)), lit(1.0))


def label_name(is_deceptive: Column) -> Column:
    return when(is_deceptive, DECEPTIVE).when(~is_deceptive, GENUINE)


def verdict(
    probability: Column, threshold: Column | float = DEFAULT_THRESHOLD
) -> Column:
    """Return ``DECEPTIVE`` at or above the threshold, ``GENUINE`` below it, and null for a null probability."""
    return label_name(probability >= threshold)


def raw_trust_score(probability: Column) -> Column:
    """Return the unrounded trust score, from 0 (certainly fake) to 100."""
    return 100 * (1 - probability)


def trust_score(probability: Column) -> Column:
    return round_half_up(raw_trust_score(probability), 1)


def deceptive_pct(probability: Column, digits: int = 1) -> Column:
    return round_half_up(100 * probability, digits)


def trust_band(score: Column) -> Column:
    return (
        when(score >= HIGH_TRUST_THRESHOLD, "High Trust")
        .when(score >= MODERATE_TRUST_THRESHOLD, "Moderate")
        .when(score.isNotNull(), "Low Trust")
    )


def product_verdict(deceptive_count: Column, review_count: Column) -> Column:
    """Label a product as suspicious if at least half of its reviews are deceptive."""
    return when(
        deceptive_count >= review_count - deceptive_count, "Suspicious Product"
    ).otherwise("Mostly Genuine")


def outcome(is_flagged: Column, is_positive: Column) -> Column:
    """Return the confusion matrix cell (TP, FP, FN or TN), with deceptive as the positive class."""
    return (
        when(is_flagged & is_positive, "TP")
        .when(is_flagged, "FP")
        .when(is_positive, "FN")
        .otherwise("TN")
    )


def stars(rating: Column) -> Column:
    return repeat(lit(STAR), rating)


def verified_mark(verified_purchase: Column) -> Column:
    return when(verified_purchase != 0, VERIFIED_MARK).otherwise(UNVERIFIED_MARK)


def with_ellipsis(text: Column) -> Column:
    return concat(text, lit(ELLIPSIS))
