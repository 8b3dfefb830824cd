"""Replace PII with deterministic, format-preserving pseudonyms, so equal values remain linkable across documents."""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from reviewlens.llm.feistel import FeistelCipher
from reviewlens.llm.personal_formats import PREFILTER_PATTERN, find_pii

# Spark redacts config values from logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.reviewlens.pseudonym.secret"
DEMO_KEY = b"public key for trials"

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
REPLACEMENT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})

log = logging.getLogger(__name__)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    if key := spark.conf.get(SECRET_CONFIG_KEY, None):
        return key.encode()
    log.warning(
        "%s is not set; anyone can reverse pseudonyms made with the trial key",
        SECRET_CONFIG_KEY,
    )
    return DEMO_KEY


def pseudonymise_text(text: Column, key: bytes, restore: bool = False) -> Column:
    """Return a struct of the pseudonymised ``text`` and the replaced ``spans`` (kind, start, end, in code points).

    Replaces card numbers, IBANs, social security and phone numbers, IPv4 addresses, dates, email local parts
    and secrets. Values that fail validation, such as a wrong check digit or an impossible date, are unchanged.
    A pseudonym depends only on the value and the key, so no lookup table is stored, and ``restore`` with the
    same key reverses it. Length is preserved for texts of any size. Null and empty texts are returned
    unchanged, with no spans.
    """
    cipher = FeistelCipher(key, inverse=restore)

    def replace_pii(original: str | None) -> tuple[str | None, list]:
        parts, spans, last_end = [], [], 0
        for pii_match in find_pii(original or "", cipher):
            parts += original[last_end : pii_match.start], pii_match.pseudonym
            spans.append((pii_match.kind, pii_match.start, pii_match.end))
            last_end = pii_match.end
        return "".join(parts) + original[last_end:] if spans else None, spans

    @arrow_udf(from_arrow_type(REPLACEMENT_TYPE))
    def replace_pii_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (replace_pii(original.as_py()) for original in texts), REPLACEMENT_TYPE
        )

    # To limit serialisation, send only texts that may contain PII to Python and return only those that changed.
    replaced = replace_pii_udf(when(text.rlike(PREFILTER_PATTERN), text))
    return struct(
        coalesce(replaced["text"], text).alias("text"), replaced["spans"].alias("spans")
    )


def pseudonymise(
    docs: DataFrame, key: bytes, text_column: str = "text", restore: bool = False
) -> DataFrame:
    """Apply ``pseudonymise_text`` to ``text_column`` without a shuffle.

    All rows, including duplicates, and all other columns are preserved.
    """
    return docs.withColumn(
        text_column, pseudonymise_text(col(text_column), key, restore)["text"]
    )
