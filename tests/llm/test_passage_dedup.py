from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm.gear_chunks import GEAR_TABLE, find_chunk_boundaries, gear_hashes
from reviewlens.llm.jobs import documents_without_repeats
from reviewlens.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import read_rows


def split_into_chunks(text, radius=24):
    data = (text or "").encode()
    return [
        data[start:end] for start, end in pairwise(find_chunk_boundaries(data, radius))
    ]


def reference_dedup(texts):
    seen = set()
    for text in texts:
        flagged_chunks = [
            (chunk, chunk in seen or bool(seen.add(chunk)))
            for chunk in split_into_chunks(text)
        ]
        runs = [
            (b"".join(chunk for chunk, _ in run), is_duplicate)
            for is_duplicate, run in groupby(flagged_chunks, lambda item: item[1])
        ]
        yield text and b"".join(
            run for run, is_duplicate in runs if not is_duplicate or len(run) < 96
        ).decode()


def test_vectorised_hash_matches_rolling_hash():
    data = generate_text(1).encode()
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            ((rolling_hashes[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == rolling_hashes[1:]


@settings(deadline=None, database=None)
@given(st.text(), st.integers(1, 40), st.integers(1, 30))
def test_chunks_are_valid_utf8_of_bounded_size_and_cover_text(text, repeats, radius):
    chunks = split_into_chunks(text * repeats, radius)
    assert "".join(chunk.decode() for chunk in chunks) == text * repeats
    assert all(0 < len(chunk) <= 6 * radius for chunk in chunks)


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:500]} inserted {text[500:]}"))
        )
        <= 3
    )


def test_removes_fifty_word_passage_after_first_occurrence(spark):
    passages = [generate_text(-i, 51) for i in range(1, 41)]
    texts = [
        f"{generate_text(100 + i, 20 + i)} {passages[i % 40]} {generate_text(300 + i)}"
        for i in range(120)
    ]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows[:40]] == texts[:40]
    for row in rows[40:]:
        ((start, end),), data = row.spans, texts[row.doc_id].encode()
        assert data[start:end].strip() in f". {passages[row.doc_id % 40]}".encode()
        assert (row.text.encode(), row.removed_bytes) == (
            data[:start] + data[end:],
            end - start,
        )


def test_handles_edge_cases_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(1, 30_000),
        generate_text(2) * 3,
        "日本語の文章です。" * 99,
        generate_text(3),
    ]
    rows = [(i - 5, text) for i, text in enumerate(texts)]
    unchanged = [rows[-1], (rows[-1][0], generate_text(4)), (None, generate_text(3))]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, [*rows, rows[-3], *unchanged]))
    )
    expected = [
        (doc_id, text) for (doc_id, _), text in zip(rows, reference_dedup(texts))
    ]
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        [*expected, expected[-3], *unchanged]
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_corpus_matches_single_pass_reference(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    result_df = documents_without_repeats(spark, sample_dir).orderBy("doc_id")
    assert (
        [row.text for row in result_df.collect()]
        == list(reference_dedup(texts))
        != texts
    )
