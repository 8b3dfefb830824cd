"""Apply fitted feature spaces to reviews, producing Spark ML vectors or long-format rows."""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, unwrap_udt
from pyspark.sql.types import StructField, StructType

from reviewlens.models.features import WORDS, FeatureSpace
from reviewlens.models.sparse import unflatten
from reviewlens.operators.model_calls import build_model_inputs, make_per_dataset_udf


def build_feature_vectors(
    reviews: DataFrame,
    spaces: Mapping[str, FeatureSpace],
    blocks: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns and one Spark ML vector column per feature block, for datasets in ``spaces``."""
    return_type = StructType([StructField(block, VectorUDT()) for block in blocks])
    vectorise_udf = make_per_dataset_udf(
        reviews.sparkSession,
        spaces,
        partial(_vectorise_batch, tuple(blocks)),
        return_type,
    )
    return (
        reviews.filter(col("dataset").isin(list(spaces)))
        .select(
            *keep,
            vectorise_udf(col("dataset"), build_model_inputs(blocks)).alias("vectors")
        )
        .select(*keep, "vectors.*")
    )


def explode_sparse_vector(vector_col: str) -> Column:
    """Explode a sparse vector column into one row of ``index`` and ``value`` per stored entry."""
    fields = unwrap_udt(vector_col)
    return inline(arrays_zip(fields["indices"], fields["values"])).alias(
        "index", "value"
    )


def compute_term_weights(
    reviews: DataFrame, spaces: Mapping[str, FeatureSpace], keep: Sequence[str]
) -> DataFrame:
    """Return one row per in-vocabulary ``term`` of each review, with its TF-IDF ``weight`` and the ``keep`` columns."""
    tfidf_udf = make_per_dataset_udf(
        reviews.sparkSession,
        spaces,
        _batch_term_weights,
        "array<struct<term string, weight double>>",
    )
    weights_df = reviews.withColumn(
        "weights", tfidf_udf(col("dataset"), build_model_inputs([WORDS]))
    )
    return weights_df.select(*keep, inline("weights"))


def _vectorise_batch(
    blocks: Sequence[str], space: FeatureSpace, inputs: pa.StructArray
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [space.block(block, inputs).to_vectors() for block in blocks], list(blocks)
    )


def _batch_term_weights(space: FeatureSpace, inputs: pa.StructArray) -> pa.ListArray:
    weights = space.block(WORDS, inputs)
    terms = space.vocabularies[WORDS].terms.take(weights.columns)
    entries = pa.StructArray.from_arrays([terms, weights.values], ["term", "weight"])
    return unflatten(weights.rows, entries, len(inputs))
