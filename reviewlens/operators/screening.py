"""Classify reviews using the user-selected ``dataset``, ``model_key`` and ``threshold`` on each row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from reviewlens.functions import text, verdicts
from reviewlens.models.classifiers import Suites, model_names
from reviewlens.operators.rejects import NO_MODEL, OK, SCORED
from reviewlens.operators.scoring import with_probabilities


def has_model(suites: Suites, dataset: Column, model: Column) -> Column:
    model_exists = lit(False)
    for name in model_names(suites):
        model_datasets = [
            dataset_name
            for dataset_name, suite in suites.items()
            if name in suite.classifiers
        ]
        model_exists = model_exists | ((model == name) & dataset.isin(model_datasets))
    return model_exists


def mark_missing_model(status: Column, suites: Suites) -> Column:
    """Replace ``ok`` with ``no_model`` where the row's ``dataset`` has no model for its ``model_key``."""
    is_missing = ~has_model(suites, col("dataset"), col("model_key"))
    return when((status == OK) & is_missing, NO_MODEL).otherwise(status)


def screen(
    df: DataFrame,
    suites: Suites,
    condition: Column | None = None,
    leading_terms: int = 0,
) -> DataFrame:
    """Classify each review using its own ``dataset``, ``model_key`` and ``threshold``.

    Adds ``probability``, ``verdict`` and ``trust_score``, which are null if the selected model does
    not exist or the row does not satisfy ``condition``. Also adds ``leading_terms`` if requested.
    """
    dataset = None if condition is None else when(condition, col("dataset"))
    probability = col("probabilities")[0]
    return with_probabilities(
        df, suites, array("model_key"), dataset, leading_terms
    ).select(
        *df.columns,
        probability.alias("probability"),
        verdicts.verdict(probability, col("threshold")).alias("verdict"),
        verdicts.trust_score(probability).alias("trust_score"),
        *(["leading_terms"] if leading_terms else []),
    )


def submission_status(suites: Suites) -> Column:
    """Return ``scored`` if a submission can be scored, otherwise the rejection reason."""
    return (
        when(text.is_blank(col("review_text")), "blank")
        .when(~has_model(suites, col("dataset"), col("model_key")), NO_MODEL)
        .otherwise(SCORED)
    )


def screen_submissions(
    submissions_df: DataFrame, suites: Suites, leading_terms: int = 0
) -> DataFrame:
    """Add a ``status`` to individual submissions and run ``screen`` on them. Blank submissions are not scored."""
    validated_df = submissions_df.withColumn("status", submission_status(suites))
    return screen(validated_df, suites, col("status") == SCORED, leading_terms)
