"""Input row statuses and selection of rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

OK = "ok"
SCORED = "scored"
NO_MODEL = "no_model"


def get_rejected_rows(df: DataFrame, *accepted_statuses: str) -> DataFrame:
    """Return rows whose ``status`` is not in ``accepted_statuses``, renaming that column to ``reason``."""
    return df.filter(~col("status").isin(*accepted_statuses)).withColumnRenamed(
        "status", "reason"
    )
