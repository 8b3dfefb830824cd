"""Explaining verdicts: any model's by its weightiest terms, the hybrid forest's by varying the review.

The variants of a review are made, scored and summarised inside its task; they never become rows.
"""

from collections.abc import Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewlens.functions import text
from reviewlens.functions.behavior import BEHAVIORS, behaviors, writing_signals
from reviewlens.functions.verdicts import EVALUATION_THRESHOLD, outcome, trust_band
from reviewlens.models.classifiers import HYBRID_FOREST, ModelSuite, Suites
from reviewlens.models.features import BEHAVIOR, HYBRID, WORDS, raw_behaviors
from reviewlens.models.surrogates import (
    BEHAVIOR_SAMPLES,
    behavior_weights,
    word_weights,
)
from reviewlens.operators.model_calls import model_inputs, per_dataset
from reviewlens.operators.ranking import exact_quantiles
from reviewlens.operators.rejects import SCORED
from reviewlens.operators.scoring import score, with_probabilities
from reviewlens.operators.screening import screen_submissions
from reviewlens.sources.small_tables import collect_small
from reviewlens.sources.storage import materialize
from reviewlens.sources.tables import METADATA

TOP_CONTRIBUTIONS = 12
LEADING_ITEMS = 5
OUTCOMES = ("TP", "TN", "FP", "FN")
MAX_QUANTILE_LISTS = 10_000
RESULT_COLUMNS = (
    *(
        "probability",
        "verdict",
        "trust_score",
        "trust_band",
        "top_terms",
        "contributions",
    ),
    *("exclamations", "questions", "caps_ratio", "avg_word_length"),
)

EXPLANATION = pa.list_(pa.struct({"item": pa.string(), "weight": pa.float64()}))
EXPLANATION_TYPE = "array<struct<item string, weight double>>"


def top_contributions(
    reviews: DataFrame, suites: Suites, key: str, count: int = TOP_CONTRIBUTIONS
) -> DataFrame:
    """Per review, the terms with the largest weight times influence in the model of ``model_key``."""
    scored = with_probabilities(
        reviews, suites, array("model_key"), leading_terms=count
    )
    return _ranked_rows(scored.select(key, "leading_terms"), "leading_terms")


def explain_verdicts(submissions: DataFrame, suites: Suites) -> DataFrame:
    """Each submission's whole result, from one pass over its text. One that is not scored has only a ``status``."""
    screened = screen_submissions(submissions, suites, TOP_CONTRIBUTIONS).select(
        "*",
        trust_band(col("trust_score")).alias("trust_band"),
        col("leading_terms.term").alias("top_terms"),
        col("leading_terms.contribution").alias("contributions"),
        *writing_signals(col("review_text")),
    )
    results = (
        when(col("status") == SCORED, col(name)).alias(name) for name in RESULT_COLUMNS
    )
    return screened.select("submission_id", "status", *results)


def explain_words(reviews: DataFrame, suites: Suites, keep: list[str]) -> DataFrame:
    """Per review, the five words (``item``) whose presence moves the score most, with ``rank`` and ``weight``."""
    words = text.words(col("review_text"))
    inputs = model_inputs(
        [BEHAVIOR],
        words=words,
        word_tokens=transform(words, text.tokens),
        seed=xxhash64("review_text"),
    )
    explain = per_dataset(
        reviews.sparkSession, _with_forest(suites), _explain_words, EXPLANATION_TYPE
    )
    return _ranked_rows(
        reviews.select(*keep, explain(col("dataset"), inputs).alias("leading")),
        "leading",
    )


def explain_behaviors(
    reviews: DataFrame, suites: Suites, population: DataFrame, keep: list[str]
) -> DataFrame:
    """Like ``explain_words`` for behaviours, which are varied as in the dataset's ``population`` of reviews."""
    suites = _with_forest(suites)
    quantiles = behavior_quantiles(population.filter(col("dataset").isin(list(suites))))
    models = {
        dataset: (suites[dataset], values) for dataset, values in quantiles.items()
    }
    explain = per_dataset(
        reviews.sparkSession, models, _explain_behaviors, EXPLANATION_TYPE
    )
    leading = explain(col("dataset"), model_inputs(HYBRID))
    return _ranked_rows(reviews.select(*keep, leading.alias("leading")), "leading")


def behavior_quantiles(reviews: DataFrame) -> dict[str, np.ndarray]:
    """Per dataset, a fixed number of exact, evenly spaced quantiles, with one column per behaviour."""
    values = reviews.select("dataset", *behaviors(col("review_text"))).select(
        "dataset", posexplode(array(*BEHAVIORS)).alias("index", "value")
    )
    lists = exact_quantiles(values, ["dataset", "index"], "value", BEHAVIOR_SAMPLES)
    rows = collect_small(lists, "quantile lists", MAX_QUANTILE_LISTS).to_pylist()
    rows.sort(key=lambda row: (row["dataset"], row["index"]))
    by_dataset = groupby(rows, lambda row: row["dataset"])
    return {
        dataset: np.column_stack([row["quantiles"] for row in own])
        for dataset, own in by_dataset
    }


def explain_outcomes(
    labelled: DataFrame, suites: Suites, population: DataFrame
) -> DataFrame:
    """Per dataset and outcome, the review with the lowest id and both of its explanations.

    An outcome without any review gives one row of ``kind`` ``none``.
    """
    shown = ["review_id", "probability", "label", "review_text"]
    own_outcome = outcome(col("probability") >= EVALUATION_THRESHOLD, col("label") == 1)

    def first(name: str) -> Column:
        example = min_by(
            struct(*shown, *METADATA), when(own_outcome == name, col("review_id"))
        )
        return struct(lit(name).alias("outcome"), example.alias("example"))

    examples = materialize(
        score(labelled, suites, [HYBRID_FOREST])
        .groupBy("dataset")
        .agg(array(*map(first, OUTCOMES)).alias("examples"))
        .select("dataset", inline("examples"))
        .select("dataset", "outcome", "example.*")
    )
    keep = ["dataset", "outcome", *shown]
    found = examples.filter(col("review_id").isNotNull())
    absent = examples.filter(col("review_id").isNull()).select(
        *keep, lit(0).alias("rank")
    )
    return (
        explain_words(found, suites, keep)
        .withColumn("kind", lit("word"))
        .unionByName(
            explain_behaviors(found, suites, population, keep).withColumn(
                "kind", lit("behavior")
            )
        )
        .unionByName(absent.withColumn("kind", lit("none")), allowMissingColumns=True)
    )


def outcomes_as_text(explained: DataFrame) -> str:
    """The result of ``explain_outcomes``, at most forty rows per dataset, as a report to read."""
    rows = collect_small(explained, "explanation rows").to_pylist()
    rows.sort(
        key=lambda row: (
            row["dataset"],
            OUTCOMES.index(row["outcome"]),
            row["kind"] != "word",
            row["rank"],
        )
    )
    lines = []
    for (dataset, name), group in groupby(
        rows, lambda row: (row["dataset"], row["outcome"])
    ):
        items = list(group)
        example = items[0]
        if example["kind"] == "none":
            lines += [f"{dataset} {name}: no example found", ""]
            continue
        lines += [
            f"{dataset} {name}: review {example['review_id']}, probability {example['probability']:.4f}",
            f"Text: {example['review_text'] or ''}",
            f"Label: {example['label']}",
            *(
                f"  {item['kind']} {item['item']}: {item['weight']:.4f}"
                for item in items
            ),
            "",
        ]
    return "\n".join(lines)


def _ranked_rows(rows: DataFrame, ranked: str) -> DataFrame:
    """One row per struct in the array column ``ranked``, with its ``rank`` from 1."""
    others = [name for name in rows.columns if name != ranked]
    exploded = rows.select(*others, posexplode(ranked).alias("position", "entry"))
    return exploded.select(*others, (col("position") + 1).alias("rank"), "entry.*")


def _with_forest(suites: Suites) -> Suites:
    return {
        name: suite.only([HYBRID_FOREST])
        for name, suite in suites.items()
        if HYBRID_FOREST in suite.classifiers
    }


def _explain_words(suite: ModelSuite, inputs: pa.StructArray) -> pa.Array:
    forest = suite.classifiers[HYBRID_FOREST]
    reviews = zip(
        inputs.field("words"),
        inputs.field("word_tokens"),
        raw_behaviors(inputs),
        inputs.field("seed"),
    )
    weights = (
        word_weights(
            suite.features, forest, words.values, tokens.values, signals, seed.as_py()
        )
        for words, tokens, signals, seed in reviews
    )
    return pa.array(map(_leading, weights), EXPLANATION)


def _explain_behaviors(
    model: tuple[ModelSuite, np.ndarray], inputs: pa.StructArray
) -> pa.Array:
    suite, quantiles = model
    forest = suite.classifiers[HYBRID_FOREST]
    terms = suite.features.block(WORDS, inputs)
    weights = behavior_weights(
        suite.features, forest, terms, raw_behaviors(inputs), quantiles
    )
    return pa.array(
        [_leading(dict(zip(BEHAVIORS, values))) for values in weights], EXPLANATION
    )


def _leading(weights: Mapping[str, float]) -> list[tuple[str, float]]:
    return sorted(weights.items(), key=lambda item: (-abs(item[1]), item[0]))[
        :LEADING_ITEMS
    ]
