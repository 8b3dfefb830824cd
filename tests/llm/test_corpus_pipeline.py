import tiktoken

import corpus_pipeline
from reviewlens.llm.bpe import SPLIT_PATTERN, read_ranks
from reviewlens.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import FIRST_VERSION, group, collect_rows, read_parquet_rows

# A fake card number.
CARD_NUMBER = "4111111111111111"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    clean = [
        (i, f"{generate_text(i)} {CARD_NUMBER}", "en", "web" if i < 80 else None)
        for i in range(100)
    ]
    clean += [
        clean[90],
        (None, generate_text(200), None, None),
        (101, generate_text(201, 3000)),
    ]
    duplicates = [(200, clean[0][1]), (201, mutate_text(clean[1][1], 1, seed=0))]
    low_quality = [
        (300, generate_text(300).replace(" ", "### ")),
        *enumerate(EDGE_CASE_TEXTS, start=301),
    ]
    with_conflicting_columns(
        documents(spark, clean + duplicates + low_quality)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = collect_rows(corpus_pipeline.run(spark, tmp_path, out))

    tables = [
        read_parquet_rows(out / FIRST_VERSION / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(table[0]) == DOCUMENTS.columns for table in tables)
    filtered, deduplicated, pseudonymised, mixed = (
        {row["doc_id"]: row["text"] for row in table} for table in tables
    )
    assert filtered == dict(row[:2] for row in clean + duplicates)
    assert deduplicated == dict(row[:2] for row in clean)
    assert (
        pseudonymised
        == {
            doc_id: text.replace(CARD_NUMBER, pseudonymised[0][-16:])
            for doc_id, text in deduplicated.items()
        }
        != deduplicated
    )
    assert mixed.items() < pseudonymised.items()
    source_counts = {
        source: len(rows) for source, rows in group(encoded, "source").items()
    }
    assert source_counts[None] == 22 and source_counts["web"] < 81

    reference_tokenizer = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(spark),
        special_tokens={},
    )
    expected = {
        doc_id: reference_tokenizer.encode_ordinary(text)
        for doc_id, text in mixed.items()
    }
    assert {row["doc_id"]: row["token_ids"] for row in encoded} == expected


def test_all_stages_accept_empty_input_with_extra_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, []))
    assert [
        stage(spark, docs_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
