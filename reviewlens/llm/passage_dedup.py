"""Passage-level deduplication: split texts into content-defined chunks and deduplicate the chunks by digest."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lag,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from reviewlens.functions.arrays import bind
from reviewlens.llm.batches import split_batches, iter_utf8_bytes
from reviewlens.llm.gear_chunks import find_chunk_boundaries
from reviewlens.llm.joins import salted_join
from reviewlens.sources.storage import materialize, scratch_folder

DIGEST_COLUMNS = ("digest_high", "digest_low")
SPANS_TYPE = "array<struct<start int, end int>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Chunks are about ``2 * radius`` bytes long. Duplicates shorter than ``min_passage_bytes`` are treated as
    common phrases and are not removed.
    """

    radius: int = 24
    min_passage_bytes: int = 96

    def __post_init__(self):
        if min(self.radius, self.min_passage_bytes) < 1:
            raise ValueError(f"{self} is out of range")


def chunk_documents(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk, with its 128-bit digest and its ``start`` and ``end`` UTF-8 byte offsets.

    Expects ``doc_id`` and ``text`` columns. The output ``version`` is a hash of the full text, which
    distinguishes different texts that share an id.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            chunk_counts = []
            starts = []
            ends = []
            digests = []
            for text in iter_utf8_bytes(batch["text"]):
                boundaries = find_chunk_boundaries(text, config.radius)
                chunk_counts.append(len(boundaries) - 1)
                starts += boundaries[:-1]
                ends += boundaries[1:]
                digests += [
                    xxhash.xxh3_128_digest(text[start:end])
                    for start, end in pairwise(boundaries)
                ]
            doc_keys = batch.select(["doc_id", "version"]).take(
                np.repeat(np.arange(len(batch)), chunk_counts)
            )
            digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            columns = [
                *doc_keys.columns,
                pa.array(starts, pa.int32()),
                pa.array(ends, pa.int32()),
                *digest_halves,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "version", "start", "end", *DIGEST_COLUMNS]
            )

    texts = docs.select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, version int, start int, end int, digest_high long, digest_low long",
    )


def find_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and sorted ``spans`` for each text containing runs of previously seen chunks."""
    chunks = chunk_documents(docs.filter("doc_id IS NOT NULL"), config)
    # Pack id and offset into one sortable number so that a hash aggregation can find the first occurrence.
    position = col("doc_id").cast("decimal(19)") * 2**31 + col("start")
    with scratch_folder(docs.sparkSession) as scratch:
        digests = chunks.groupBy(*DIGEST_COLUMNS).agg(
            F.min(position).alias("first_place"), count("*").alias("size")
        )
        duplicate_digests = scratch.write_table(digests.filter("size > 1"))
        duplicates = salted_join(
            chunks, duplicate_digests, DIGEST_COLUMNS, ["doc_id", "start"]
        ).filter(position > col("first_place"))

        # Gaps and islands: adjacent duplicate chunks are preceded by the same number of retained bytes.
        doc_window = Window.partitionBy("doc_id", "version").orderBy("start")
        is_duplicate_row = lag("start").over(doc_window).eqNullSafe(col("start"))
        retained_bytes_before = col("end") - F.sum(col("end") - col("start")).over(
            doc_window
        )
        return materialize(
            duplicates.withColumn("repeated_row", is_duplicate_row)
            .filter("NOT repeated_row")
            .withColumn("kept_before", retained_bytes_before)
            .groupBy("doc_id", "version", "kept_before")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .filter(col("end") - col("start") >= config.min_passage_bytes)
            .groupBy("doc_id", "version")
            .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        )


def remove_repeated_passages(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence by integer id and then offset.

    Returns ``doc_id``, the remaining ``text``, the removed ``spans`` (UTF-8 byte offsets) and ``removed_bytes``
    for each input row.

    Later occurrences are removed even within the same text, except for the partial chunks at either end of
    a passage. Texts are never truncated. Null and empty texts are unchanged. Duplicate rows are not
    deduplicated against each other and get identical results. Rows with a null id are excluded from matching
    and returned unchanged. Other columns are ignored; empty input produces empty output.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )
    spans = col("spans")
    removed_bytes = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        texts.withColumn("version", F.hash("text"))
        .join(find_repeated_passages(texts, config), ["doc_id", "version"], "left")
        .withColumn("spans", coalesce(spans, array().cast(SPANS_TYPE)))
        .select(
            "doc_id",
            when(size(spans) > 0, _remove_spans(col("text"), spans))
            .otherwise(col("text"))
            .alias("text"),
            spans,
            removed_bytes.alias("removed_bytes"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_retained_segments(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return concat_ws("", bind(text.cast("binary"), extract_retained_segments))
