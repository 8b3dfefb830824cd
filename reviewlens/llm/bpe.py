"""Byte-level BPE column functions. They require no shuffle and also work on streaming DataFrames."""

import hashlib
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reviewlens.errors import MissingInputError
from reviewlens.llm.batches import split_batches
from reviewlens.llm.bpe_decoder import StreamingDecoder, build_decode_table
from reviewlens.llm.bpe_transducer import MergeTransducer, concatenate_runs, parse_ranks
from reviewlens.llm.words import null_to_empty
from reviewlens.sources.small_tables import share
from reviewlens.sources.storage import Folder

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PIECES_TYPE = pa.list_(pa.string())
DECODE_BATCH_SIZE = 4096
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def read_ranks(
    spark: SparkSession, tokenizer_dir: str | None = None, file_name: str = RANK_FILE
) -> dict[bytes, int]:
    """Read a rank file from any directory accessible to Spark. Defaults to the local path in ``TOKENIZER_DIR``."""
    if not tokenizer_dir and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError("name the tokenizer's folder, or set TOKENIZER_DIR")
    folder = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return parse_ranks(Folder(spark, str(folder)).read_text(file_name))


class BytePairCodec:
    """BPE encoder and decoder for a single vocabulary, without special tokens.

    The compiled merges are broadcast once. Each Python worker determinises the transducer lazily and caches
    the result across tasks. Rows are processed independently, so duplicate rows, extra columns and empty
    tables need no special handling.

    Token ids are copied several times when returned from Python. To limit memory use, the codec sets
    a small Arrow batch size unless the session already configures one.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        split_pattern: str = SPLIT_PATTERN,
    ):
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        self._transducer = share(spark, MergeTransducer(ranks))
        self._spellings = share(spark, build_decode_table(ranks))
        self._splitter = regex.compile(split_pattern)

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null or empty text produces an empty array."""
        transducer = self._transducer
        splitter = self._splitter

        def encode_chunk(texts: pa.Array) -> pa.ListArray:
            pieces = pa.array(
                [
                    splitter.findall(text, concurrent=False)
                    for text in texts.to_pylist()
                ],
                PIECES_TYPE,
            )
            distinct = pieces.values.dictionary_encode()
            return concatenate_runs(
                transducer.value.encode(distinct.dictionary).take(distinct.indices),
                pieces.offsets,
            )

        @arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            chunks = split_batches([pa.record_batch({"text": texts})], "text")
            ids = pa.concat_arrays([encode_chunk(chunk["text"]) for chunk in chunks])
            # The worker stays alive during later stages and would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()
            return ids

        return encode_texts(null_to_empty(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null array produces an empty string; invalid ids and bytes become U+FFFD."""
        decode_table = self._spellings

        @arrow_udf("string")
        def decode_ids(sequences: pa.Array) -> pa.Array:
            return pa.array(
                (
                    "".join(_decode_ids(ids, decode_table.value))
                    for ids in _iter_id_arrays(sequences)
                ),
                pa.string(),
            )

        return decode_ids(ids)

    def checksums(self, ids: Column) -> Column:
        """Return a struct of ``n_tokens``, ``ids_sha256`` (over little-endian 32-bit ids) and ``decoded_sha256``.

        When chained directly after ``encode``, both UDFs run in the same worker and the ids never leave it.
        """
        decode_table = self._spellings
        fields = {
            "n_tokens": pa.int64(),
            "ids_sha256": pa.string(),
            "decoded_sha256": pa.string(),
        }

        def checksum_sequence(ids: np.ndarray) -> tuple[int, str, str]:
            decoded_hash = hashlib.sha256()
            for text in _decode_ids(ids, decode_table.value):
                decoded_hash.update(text.encode())
            return (
                len(ids),
                hashlib.sha256(ids.astype("<u4")).hexdigest(),
                decoded_hash.hexdigest(),
            )

        @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def compute_checksums(sequences: pa.Array) -> pa.Array:
            return pa.array(
                map(checksum_sequence, _iter_id_arrays(sequences)), pa.struct(fields)
            )

        return compute_checksums(ids)


def _iter_id_arrays(sequences: pa.Array) -> Iterator[np.ndarray]:
    for sequence in sequences:
        yield (
            sequence.values.fill_null(-1).to_numpy()
            if sequence.is_valid
            else np.empty(0, np.int32)
        )


def _decode_ids(ids: np.ndarray, decode_table: pa.BinaryArray) -> Iterator[str]:
    decoder = StreamingDecoder(decode_table)
    for start in range(0, len(ids), DECODE_BATCH_SIZE):
        yield decoder.feed(ids[start : start + DECODE_BATCH_SIZE].tolist())
    yield decoder.finish()
