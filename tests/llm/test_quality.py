from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewlens.llm.jobs import document_quality
from reviewlens.llm.quality import (
    BASE_COUNTS,
    drop_low_quality,
    evaluate_quality,
    compute_text_stats,
)
from reviewlens.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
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
from tests.support.tables import read_rows


def plain_counts(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a a a a a a",
        "a b c d e x a b c d e",
        "ab c d e f a bc d e f",
    ]
    texts.append(f"{generate_text(1, 30_000)} {generate_text(1, 50)}")
    rows = (
        documents(spark, texts)
        .repartition(2)
        .select("doc_id", compute_text_stats(col("text")))
        .collect()
    )
    assert {doc_id: counts[:5] for doc_id, counts in rows} == dict(
        enumerate(map(plain_counts, texts))
    )


def test_chi_square_quantiles_match_published_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.5, 5),
    ] == pytest.approx([7.378, 4.351], abs=1e-3)


def test_mcd_is_robust_to_one_third_outliers_and_handles_constant_pool(spark):
    rng = np.random.default_rng(0)
    center = [1.0, -2.0, 0.5]
    covariance = np.array([[1.0, 0.9, 0.2], [0.9, 1.0, 0.1], [0.2, 0.1, 0.5]])
    # Multivariate outliers: each coordinate is in the normal range, but together they violate the correlation.
    outliers = rng.normal([2.8, -3.8, 0.5], 0.5, (1500, 3))
    points = [
        (1, point.tolist())
        for point in (*rng.multivariate_normal(center, covariance, 3000), *outliers)
    ]
    points = create_local_dataframe(
        spark, points + [(2, [7.0, 7.0, 7.0])] * 50, "pool long, point array<double>"
    )
    estimates = {
        row.pool: row
        for row in MinimumCovarianceDeterminant([0.01] * 3).fit(points).collect()
    }

    def get_covariance(pool):
        whitening = np.array(
            [row + [0] * (3 - len(row)) for row in estimates[pool].whitening]
        )
        return np.linalg.inv(whitening.T @ whitening)

    assert estimates[1].center == pytest.approx(center, abs=0.08)
    assert get_covariance(1) == pytest.approx(covariance, abs=0.15)
    assert estimates[1].log_det == pytest.approx(
        np.linalg.slogdet(get_covariance(1))[1]
    )
    assert get_covariance(2) == pytest.approx(np.eye(3) * 0.01**2)


def test_mcd_fits_each_pool_independently_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr("reviewlens.llm.robust_covariance.ESTIMATES_PER_TASK", 10)
    offsets = [-0.2, -0.1, -0.1, 0.0, 0.0, 0.0, 0.1, 0.1, 0.2, 50.0, 60.0]
    points = [(pool, [pool + offset]) for pool in range(20) for offset in offsets]
    estimates_df = MinimumCovarianceDeterminant([0.1]).fit(
        create_local_dataframe(spark, points, "pool long, point array<double>")
    )
    assert [
        row.center[0] for row in estimates_df.orderBy("pool").collect()
    ] == pytest.approx(range(20), abs=0.05)


def test_quality_is_evaluated_relative_to_peer_group(spark):
    rows = [(i, generate_text(i), "en", "web") for i in range(60)]
    rows += [(100 + i, generate_text(i).upper(), "en", None) for i in range(35)]
    clean = [
        (200, generate_text(1), "en", "rare"),
        (201, generate_text(2), None, None),
        (202, generate_text(3, 30_000)),
        (None, generate_text(4)),
    ]
    low_quality = [
        (300, generate_text(5).upper()),
        (301, generate_text(6).replace(" ", " | ")),
        (302, generate_text(7).upper(), "en", "rare"),
    ]
    low_quality += [(400 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + 2 * (clean + low_quality))
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row[0] for row in rows + 2 * clean
    )


@pytest.mark.parametrize(
    "texts", [[], [generate_text(1), generate_text(2).upper(), None]]
)
def test_falls_back_to_base_rules_with_too_few_documents(spark, texts):
    verdicts = evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.distance, row.kept) for row in verdicts] == [
        (None, text is not None) for text in texts
    ]


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    result_df = document_quality(spark, sample_dir)
    assert not uses_python_udf(result_df)
    verdicts = {row.doc_id: row for row in result_df.collect()}
    for document in read_rows(sample_dir, "documents"):
        row = verdicts[document["doc_id"]]
        assert tuple(row[name] for name in BASE_COUNTS) == plain_counts(
            document["text"]
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if not verdicts[label["doc_id"]].base_failed
    ]
    low_quality_kept, high_quality_kept = (
        [verdicts[row["doc_id"]].kept for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert np.mean(high_quality_kept) > 0.99
    assert np.mean(low_quality_kept) < 0.1
