"""Tests that training tasks consume all input before yielding results. All features and labels are synthetic."""

import tracemalloc

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from reviewlens.operators import spooling
from reviewlens.operators.large_forests import grow_trees
from reviewlens.operators.large_logistic import minimise_log_loss


@pytest.fixture
def examples(spark):
    rows = [(n % 2, Vectors.sparse(3, [n % 3], [1.0 + n % 2])) for n in range(60)]
    return spark.sparkContext.parallelize(rows, 2).toDF(["label", "features"])


@pytest.fixture
def early_answers(spark, examples, monkeypatch):
    """Count results that mapInArrow functions and coalesced or persisted RDDs yield before exhausting their input."""
    early_result_count = spark.sparkContext.accumulator(0)
    dataframe_cls = type(examples)

    def instrument(func):
        def run(*args):
            exhausted = []

            def iter_inputs():
                yield from args[-1]
                exhausted.append(True)

            for result in func(*args[:-1], iter_inputs()):
                early_result_count.add(int(not exhausted))
                yield result

        return run

    def instrument_rdd_method(method):
        def wrapper(rdd, *args):
            if hasattr(rdd, "func"):
                rdd.func = instrument(rdd.func)
            return method(rdd, *args)

        return wrapper

    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, instrument(func), schema),
    )
    for name in ("coalesce", "persist"):
        monkeypatch.setattr(RDD, name, instrument_rdd_method(getattr(RDD, name)))
    return early_result_count


def test_logistic_training_consumes_each_partition_before_yielding(
    examples, early_answers
):
    assert (
        minimise_log_loss(
            examples, ["features"], 3, 60, np.ones(2), max_rounds=1
        ).rounds
        == 1
    )
    assert early_answers.value == 0


def test_forest_training_consumes_each_partition_before_yielding(
    examples, early_answers
):
    assert (
        grow_trees(
            examples, 3, np.ones(2), trees=3, min_leaf=1, max_depth=5, max_nodes=100
        ).num_rows
        > 3
    )
    assert early_answers.value == 0


def test_spooling_preserves_order_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(spooling, "HELD_BYTES", 100_000)
    tracemalloc.start()
    try:
        assert [
            chunk[-1]
            for chunk in spooling.spool_results(np.full(10_000, n) for n in range(100))
        ] == list(range(100))
        assert tracemalloc.get_traced_memory()[1] < 2_000_000
    finally:
        tracemalloc.stop()
    assert not list(spooling.spool_results([]))
