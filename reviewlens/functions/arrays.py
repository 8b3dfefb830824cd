"""Array helpers that process each review within its row to avoid a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def value_counts(values: Column) -> Column:
    """Count each distinct element and return an array of ``(value, count)`` in ascending order of value."""

    def run_length_encode(sorted_values: Column) -> Column:
        def compute_run_lengths(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, run_index: struct(
                    sorted_values[end].alias("value"),
                    (end - coalesce(get(run_ends, run_index - 1), lit(-1))).alias(
                        "count"
                    ),
                ),
            )

        indices = transform(sorted_values, lambda _, i: i)
        return bind(
            F.filter(
                indices,
                lambda i: ~sorted_values[i].eqNullSafe(get(sorted_values, i + 1)),
            ),
            compute_run_lengths,
        )

    return bind(sort_array(values), run_length_encode)
