from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import desc

from reviewlens.llm.mixing import (
    MixTarget,
    build_mix_schedule,
    mix_sources,
    compute_source_weights,
)
from reviewlens.sources.small_tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_words,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support.tables import group, sort_rows, collect_rows

TOKEN_COUNTS = np.array([900_000, 90_000, 9_000, 1_000])
TARGET = MixTarget(entropy=0.97, max_epochs=3.5, block_size=8)


def compute_weights(spark, target):
    sources_df = create_local_dataframe(
        spark, [(int(tokens),) for tokens in (*TOKEN_COUNTS, 0)], "tokens long"
    )
    rows = compute_source_weights(sources_df, target).orderBy(desc("tokens")).collect()
    weights = np.array([row.weight for row in rows])
    assert weights == pytest.approx(
        TOKEN_COUNTS ** rows[0].exponent / (TOKEN_COUNTS ** rows[0].exponent).sum()
    )
    return weights


def entropy(weights):
    return -(weights @ np.log(weights)) / np.log(len(weights))


@pytest.fixture(scope="module")
def rows():
    sources = ["web"] * 240 + ["books"] * 40 + [None] * 20
    return [
        (doc_id, generate_text(doc_id, 10 + doc_id % 50), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def schedule(spark, rows):
    schedule_df = build_mix_schedule(documents(spark, rows), TARGET)
    assert not uses_python_udf(schedule_df)
    return sort_rows(collect_rows(schedule_df), "token_offset")


def test_exponent_achieves_target_entropy(spark):
    assert entropy(
        compute_weights(spark, MixTarget(entropy=0.8, max_epochs=1000))
    ) == pytest.approx(0.8, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = compute_weights(spark, MixTarget(entropy=1, max_epochs=4, budget=0.5))
    assert max(weights * 0.5 * TOKEN_COUNTS.sum() / TOKEN_COUNTS) == pytest.approx(
        4, abs=1e-4
    )


def test_weights_stay_proportional_when_target_entropy_is_already_met(spark):
    assert compute_weights(spark, MixTarget(entropy=0.1)) == pytest.approx(
        TOKEN_COUNTS / TOKEN_COUNTS.sum()
    )


def test_each_source_fills_token_budget_with_shuffled_blocks(rows, schedule):
    by_source = group(schedule, "source")
    budgets = [samples[0]["token_budget"] for samples in by_source.values()]
    assert sum(budgets) == pytest.approx(
        sum(len(reference_words(row[1])) for row in rows), abs=2
    )
    for source, samples in by_source.items():
        *offsets, total_tokens = accumulate(
            (sample["n_tokens"] for sample in samples), initial=0
        )
        assert [sample["token_offset"] for sample in samples] == offsets
        assert offsets[-1] < samples[0]["token_budget"] <= total_tokens
        block_keys = [
            key
            for key, _ in groupby(
                (sample["epoch"], sample["block"]) for sample in samples
            )
        ]
        assert len(block_keys) == len(set(block_keys))
        *full_epochs, last_epoch = (
            [sample["doc_id"] for sample in epoch_samples]
            for epoch_samples in group(samples, "epoch").values()
        )
        assert all(
            sorted(doc_ids) == [row[0] for row in rows if row[3] == source]
            for doc_ids in full_epochs
        )
        assert (
            len(set(map(tuple, full_epochs)))
            == len(full_epochs)
            == (0 if source == "web" else 2)
        )
        assert len(set(last_epoch)) == len(last_epoch)


def test_mix_matches_schedule_regardless_of_order_and_partitioning(
    spark, rows, schedule
):
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]).repartition(3))
    mixed_df = mix_sources(docs_df, TARGET)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        sample["doc_id"] for sample in schedule
    )


def test_proportional_mix_preserves_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (50, generate_text(1, 30_000), None, None),
    ]
    mixed_df = mix_sources(
        documents(spark, [*rows, (60, None, "en", "wordless")]), MixTarget(entropy=0)
    )
    assert Counter(row[:2] for row in mixed_df.collect()) == Counter(
        row[:2] for row in rows
    )


def test_handles_empty_input_and_rejects_infeasible_budget(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        MixTarget(budget=2, max_epochs=1)
