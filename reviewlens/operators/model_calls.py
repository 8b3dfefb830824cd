"""Apply fitted models to review rows in the scan stage, without a shuffle.

Spark expressions prepare tokens and behavioural features. Term lookup and tree traversal run in an
Arrow UDF against the broadcast model. Implemented as joins, they would shuffle about 50 rows per
review for the terms and about 100 per tree level.
"""

from collections.abc import Callable, Collection, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lower, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reviewlens.functions import text
from reviewlens.functions.behavior import behaviors
from reviewlens.models.features import BEHAVIOR, CHARS, HASHED, TOP_WORDS, WORDS
from reviewlens.models.sparse import batch_rows_by_dataset
from reviewlens.sources.small_tables import broadcast_values

# Reviews per chunk of an Arrow batch, sized so that the working arrays fit in the CPU cache.
BATCH_ROWS = 512


class BroadcastModels(dict):
    """Models keyed by dataset, broadcast once and reused across calls to avoid repeated deserialization."""

    def __init__(self, spark: SparkSession, models: Mapping[str, Any]):
        super().__init__(models)
        self.broadcasts = dict(zip(models, broadcast_values(spark, models.values())))


def build_model_inputs(
    blocks: Collection[str],
    wants_behavior: Column | None = None,
    **extra_fields: Column
) -> Column:
    """Build a struct of the review inputs required by the given feature blocks.

    Writing-style features are costly, so they are skipped for rows that do not satisfy ``wants_behavior``.
    """
    review_text = col("review_text")
    fields = dict(extra_fields)
    if WORDS in blocks or TOP_WORDS in blocks:
        fields["tokens"] = text.normalize_for_tokenization(review_text)
    if CHARS in blocks:
        fields["lower_words"] = text.words(lower(review_text))
    if HASHED in blocks:
        fields["buckets"] = text.token_buckets(review_text)
    if BEHAVIOR in blocks:
        behavior_text = (
            review_text if wants_behavior is None else when(wants_behavior, review_text)
        )
        fields["behaviors"] = array(*behaviors(behavior_text))
    return struct(*(value.alias(name) for name, value in fields.items()))


def make_per_dataset_udf(
    spark: SparkSession,
    models: Mapping[str, Any],
    batch_fn: Callable[[Any, pa.StructArray], pa.Array],
    return_type: DataType | str,
) -> Callable[[Column, Column], Column]:
    """Create a UDF of ``(dataset, inputs)`` that calls ``batch_fn`` with the model for each row's dataset.

    The UDF returns null for datasets without a model. Models are broadcast separately, so a worker
    deserializes only the ones it needs.
    """
    return_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(return_type)
    broadcasts = (
        models
        if isinstance(models, BroadcastModels)
        else BroadcastModels(spark, models)
    ).broadcasts

    @arrow_udf(return_type)
    def apply_models(datasets: pa.Array, inputs: pa.Array) -> pa.Array:
        results, offset = [pa.array([], arrow_type)], 0
        result_indices = np.full(len(datasets), -1)
        for dataset, row_indices in batch_rows_by_dataset(datasets, BATCH_ROWS):
            if dataset in broadcasts:
                results.append(
                    batch_fn(broadcasts[dataset].value, inputs.take(row_indices)).cast(
                        arrow_type
                    )
                )
                result_indices[row_indices] = np.arange(
                    offset, offset + len(row_indices)
                )
                offset += len(row_indices)
        return pa.concat_arrays(results).take(
            pa.array(result_indices, mask=result_indices < 0)
        )

    # Prevent the optimizer from duplicating the UDF call into filters, which would score each review again.
    return apply_models.asNondeterministic()
