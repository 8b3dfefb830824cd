"""Predict deception probabilities with fitted models. The operators support batch and streaming DataFrames."""

from collections.abc import Callable, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    col,
    explode,
    lit,
    map_from_arrays,
)

from reviewlens.functions import verdicts
from reviewlens.models.classifiers import ModelSuite, Suites, model_names
from reviewlens.models.features import BEHAVIOR, WORDS
from reviewlens.models.sparse import SparseRows, flatten, unflatten
from reviewlens.operators.model_calls import build_model_inputs, make_per_dataset_udf
from reviewlens.sources.tables import METADATA

CONTRIBUTIONS_SCHEMA = "array<struct<term string, contribution double>>"


def with_probabilities(
    df: DataFrame,
    suites: Suites,
    models: Sequence[str] | Column,
    model_dataset: Column | None = None,
    leading_terms: int = 0,
) -> DataFrame:
    """Add deception ``probabilities``, one per requested model, and the ``known_terms`` count to each review.

    ``models`` is a list of model names or an array column of names per row. Models are looked up in the
    suite for ``model_dataset``, which defaults to the review's dataset. Missing models yield null.
    Null or absent metadata columns use their defaults. If ``leading_terms`` is nonzero, that many top
    contributing terms are added for the first model, reusing the same term weights.
    """
    names = model_names(suites) if isinstance(models, Column) else models
    requested_models = (
        models if isinstance(models, Column) else array(*map(lit, models))
    )
    if not set(names).issuperset(model_names(suites)):
        suites = {dataset: suite.only(names) for dataset, suite in suites.items()}
    model_blocks = [
        (name, model.blocks)
        for suite in suites.values()
        for name, model in suite.classifiers.items()
    ]
    behavior_models = sorted(
        {name for name, blocks in model_blocks if BEHAVIOR in blocks}
    )
    inputs = build_model_inputs(
        {block for _, blocks in model_blocks for block in blocks}
        | ({WORDS} if leading_terms else set()),
        wants_behavior=arrays_overlap(
            requested_models, lit(behavior_models).cast("array<string>")
        ),
        models=requested_models,
    )
    return_type = "probabilities array<double>, known_terms int"
    if leading_terms:
        return_type += f", leading_terms {CONTRIBUTIONS_SCHEMA}"
    predict_udf = make_per_dataset_udf(
        df.sparkSession, suites, partial(_predict, leading_terms), return_type
    )
    return (
        df.withColumns(
            {name: lit(None).cast("int") for name in METADATA if name not in df.columns}
        )
        .withColumn("inputs", inputs)
        .withColumn(
            "model_dataset", col("dataset") if model_dataset is None else model_dataset
        )
        .withColumn("scores", predict_udf(col("model_dataset"), col("inputs")))
        .select(*df.columns, "model_dataset", "scores.*")
    )


def score(
    df: DataFrame,
    suites: Suites,
    models: Sequence[str],
    model_dataset: Column | None = None,
) -> DataFrame:
    """Run ``with_probabilities`` and return one row per review and available ``model``, with its ``probability``."""
    model_scores = explode(map_from_arrays(lit(list(models)), "probabilities"))
    return (
        with_probabilities(df, suites, models, model_dataset)
        .select(
            *df.columns,
            "model_dataset",
            "known_terms",
            model_scores.alias("model", "probability"),
        )
        .where(col("probability").isNotNull())
    )


def score_with_verdicts(df: DataFrame, suites: Suites, model: str) -> DataFrame:
    """Score reviews with one model and add the ``verdict`` at the default threshold."""
    return score(df, suites, [model]).withColumn(
        "verdict", verdicts.verdict(col("probability"))
    )


def score_across_datasets(
    df: DataFrame, suites: Suites, models: Sequence[str], own: bool
) -> DataFrame:
    """Score each review with every other dataset's suite, and also with its own if ``own`` is true."""
    datasets = lit(sorted(suites)).cast("array<string>")
    return score(
        df,
        suites,
        models,
        explode(datasets if own else array_remove(datasets, col("dataset"))),
    )


def _predict(
    leading_terms: int, suite: ModelSuite, inputs: pa.StructArray
) -> pa.StructArray:
    get_block = cache(partial(suite.features.block, inputs=inputs))
    row_indices, models = flatten(inputs.field("models"))
    probabilities = np.full(len(row_indices), np.nan)
    for name in suite.classifiers.keys() & models.unique().to_pylist():
        classifier = suite.classifiers[name]
        request_indices = np.flatnonzero(pc.equal(models, name).fill_null(False))
        features = SparseRows.side_by_side(
            [get_block(block) for block in classifier.blocks]
        )
        probabilities[request_indices] = classifier.probability(
            features.take(row_indices[request_indices])
        )
    known_terms = np.zeros(len(inputs), int)
    if "tokens" in inputs.type.names and WORDS in suite.features.vocabularies:
        known_terms = np.bincount(get_block(WORDS).rows, minlength=len(inputs))
    review_probabilities = unflatten(
        row_indices, pa.array(probabilities, from_pandas=True), len(inputs)
    )
    fields = {"probabilities": review_probabilities, "known_terms": known_terms}
    if leading_terms:
        first_models = pc.list_element(inputs.field("models"), 0)
        fields["leading_terms"] = _top_term_contributions(
            suite, get_block, first_models, leading_terms
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _top_term_contributions(
    suite: ModelSuite, get_block: Callable[[str], SparseRows], models: pa.Array, n: int
) -> pa.Array:
    """Return each review's top ``n`` terms by weight times influence. Models not based on ``WORDS`` yield none."""
    word_models = {
        name: model
        for name, model in suite.classifiers.items()
        if model.blocks[0] == WORDS
    }
    if not word_models:
        return pa.array([[]] * len(models))
    weights = get_block(WORDS)
    contributions = np.zeros(len(weights.values))
    for name, classifier in word_models.items():
        model_mask = (models.to_numpy(zero_copy_only=False) == name)[weights.rows]
        contributions[model_mask] = (
            weights.values[model_mask]
            * classifier.influence[weights.columns[model_mask]]
        )
    sorted_indices = np.lexsort((weights.columns, -contributions, weights.rows))
    ranks = np.arange(len(sorted_indices)) - np.searchsorted(weights.rows, weights.rows)
    top_indices = sorted_indices[(ranks < n) & (contributions[sorted_indices] > 0)]
    terms = suite.features.vocabularies[WORDS].terms.take(weights.columns[top_indices])
    entries = pa.StructArray.from_arrays(
        [terms, contributions[top_indices]], ["term", "contribution"]
    )
    return unflatten(weights.rows[top_indices], entries, len(models))
