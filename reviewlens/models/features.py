"""A dataset's fitted vocabularies and scaler. Each classifier uses one or more feature blocks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlens.functions.behavior import BEHAVIOR_FEATURES
from reviewlens.functions.text import HASH_BUCKETS
from reviewlens.models.sparse import SparseRows, flatten

WORDS = "words"
TOP_WORDS = "top_words"
CHARS = "chars"
HASHED = "hashed"
BEHAVIOR = "behavior"
HYBRID = (WORDS, BEHAVIOR)

# Maximum size of each fitted vocabulary, and the number of features in the other blocks.
VOCABULARY_SIZES = {WORDS: 5000, TOP_WORDS: 2500, CHARS: 2500}
FIXED_WIDTHS = {HASHED: HASH_BUCKETS, BEHAVIOR: len(BEHAVIOR_FEATURES)}

NGRAM_SIZES = (2, 3, 4)
# Lookup table of the bytes in ``normalize_for_tokenization`` output that can be part of a token.
IS_TOKEN_BYTE = np.array(
    [
        not byte.isascii() or byte.isalnum() or byte == "_"
        for byte in map(chr, range(256))
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """Terms sorted by code point, with their inverse document frequencies (IDF)."""

    terms: pa.StringArray
    idf: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "Vocabulary":
        table = table.sort_by("term")
        return cls(
            table["term"].combine_chunks().cast(pa.string()), table["idf"].to_numpy()
        )

    def index_of(self, terms: pa.Array) -> np.ndarray:
        """Return each term's vocabulary index, or -1 for out-of-vocabulary terms."""
        if isinstance(terms, pa.DictionaryArray):
            return self.index_of(terms.dictionary)[terms.indices.to_numpy()]
        return pc.index_in(terms, self.terms).fill_null(-1).to_numpy()

    def weigh(self, rows: np.ndarray, terms: pa.Array, n_rows: int) -> SparseRows:
        """Compute TF-IDF from (row, term) occurrences: ``(1 + ln count) * idf``, L2-normalized per row."""
        columns = self.index_of(terms)
        in_vocabulary = columns >= 0
        counts = SparseRows.counting(
            rows[in_vocabulary], columns[in_vocabulary], n_rows, len(self.idf)
        )
        tfidf = (1 + np.log(counts.values)) * self.idf[counts.columns]
        return counts._replace(
            values=tfidf / np.sqrt(counts.row_sums(tfidf * tfidf))[counts.rows]
        )


@dataclass(frozen=True)
class Scaler:
    """Mean and scale of each behavior feature, in ``BEHAVIOR_FEATURES`` order."""

    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def by_name(
        cls, names: Sequence[str], means: Sequence[float], scales: Sequence[float]
    ) -> "Scaler":
        order = [names.index(behavior) for behavior in BEHAVIOR_FEATURES]
        return cls(np.array(means)[order], np.array(scales)[order])

    def standardise(self, behaviors: np.ndarray) -> np.ndarray:
        return (behaviors - self.means) / self.scales


@dataclass(frozen=True)
class FeatureSpace:
    """Converts the tokens, words and behavior features extracted by Spark into classifier input."""

    stop_words: Sequence[str]
    vocabularies: Mapping[str, Vocabulary]
    scaler: Scaler | None

    def width(self, blocks: Sequence[str]) -> int:
        return sum(
            FIXED_WIDTHS.get(block) or len(self.vocabularies[block].idf)
            for block in blocks
        )

    def block(self, block: str, inputs: pa.StructArray) -> SparseRows:
        """Compute one feature block for a batch of ``build_model_inputs`` structs."""
        if block == BEHAVIOR:
            return SparseRows.from_dense(
                self.scaler.standardise(to_behavior_matrix(inputs))
            )
        if block == HASHED:
            rows, buckets = flatten(inputs.field("buckets"))
            return SparseRows.counting(
                rows, buckets.to_numpy(), len(inputs), HASH_BUCKETS
            )
        if block == CHARS:
            return self.vocabularies[CHARS].weigh(
                *char_grams(inputs.field("lower_words")), len(inputs)
            )
        return self.weigh_tokens(
            *split_tokens(inputs.field("tokens")), len(inputs), block
        )

    def weigh_tokens(
        self, rows: np.ndarray, tokens: pa.Array, n_rows: int, block: str = WORDS
    ) -> SparseRows:
        """Compute TF-IDF weights of unigrams and bigrams after removing stop words."""
        return self.vocabularies[block].weigh(
            *extract_unigrams_and_bigrams(rows, tokens, self.stop_words), n_rows
        )


def split_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray]:
    """Tokenize a batch of ``normalize_for_tokenization`` output and return (row indices, tokens).

    Transferring one string per review is much cheaper than matching and copying each token separately.
    """
    joined = b" ".join([*texts.cast(pa.binary()).to_numpy(zero_copy_only=False), b""])
    boundaries = np.flatnonzero(
        np.diff(IS_TOKEN_BYTE.take(np.frombuffer(joined, np.uint8)), prepend=False)
    )
    offsets = np.append(boundaries, len(joined)).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries), pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    token_indices = 2 * np.flatnonzero(boundaries[1::2] - boundaries[::2] >= 2)
    row_ends = boundaries[token_indices].searchsorted(
        np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    )
    return np.arange(len(texts)).repeat(np.diff(row_ends, prepend=0)), segments.take(
        token_indices
    )


def extract_unigrams_and_bigrams(
    rows: np.ndarray, tokens: pa.Array, stop_words: Sequence[str]
) -> tuple[np.ndarray, pa.StringArray]:
    """Remove stop words, then return the unigrams and bigrams as (row indices, terms)."""
    non_stop_indices = np.flatnonzero(
        pc.invert(pc.is_in(tokens, pa.array(stop_words, pa.string())))
    )
    rows = rows[non_stop_indices]
    tokens = tokens.take(non_stop_indices).cast(pa.string())
    bigram_starts = np.flatnonzero(rows[:-1] == rows[1:])
    bigrams = pc.binary_join_element_wise(
        tokens.take(bigram_starts), tokens.take(bigram_starts + 1), " "
    )
    return np.concatenate([rows, rows[bigram_starts]]), pa.concat_arrays(
        [tokens, bigrams]
    )


def char_grams(words: pa.ListArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the character 2- to 4-grams of the space-padded words as (row indices, n-grams).

    A review has about three n-grams per character. Extracting them once per distinct word in a batch is several
    times faster than building them all as strings, which is what Spark's array functions would do.
    """

    def extract_ngrams(padded: str) -> list[str]:
        return [
            padded[start : start + size]
            for size in NGRAM_SIZES
            for start in range(len(padded) - size + 1)
        ]

    rows, occurrences = flatten(words)
    occurrences = occurrences.dictionary_encode()
    word_ngrams = pa.array(
        [extract_ngrams(f" {word} ") for word in occurrences.dictionary.to_pylist()],
        pa.list_(pa.string()),
    )
    ngrams = word_ngrams.flatten().dictionary_encode()
    positions, ngram_ids = flatten(
        pa.ListArray.from_arrays(word_ngrams.offsets, ngrams.indices).take(
            occurrences.indices
        )
    )
    return rows[positions], pa.DictionaryArray.from_arrays(ngram_ids, ngrams.dictionary)


def to_behavior_matrix(inputs: pa.StructArray) -> np.ndarray:
    return (
        inputs.field("behaviors")
        .flatten()
        .to_numpy()
        .reshape(-1, len(BEHAVIOR_FEATURES))
    )
