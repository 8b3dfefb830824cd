"""From raw documents to token ids: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns.
See each stage's operator for how it handles nulls, duplicate rows and other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from reviewlens.llm.bpe import BytePairCodec, read_ranks
from reviewlens.llm.mixing import MixTarget, mix_sources
from reviewlens.llm.near_duplicates import drop_near_duplicates
from reviewlens.llm.pseudonyms import pseudonymise, get_pseudonym_key
from reviewlens.llm.quality import drop_low_quality
from reviewlens.llm.tables import DOCUMENTS
from reviewlens.sources.versions import publish_job_outputs

# Mixing runs after deduplication, so it never upsamples. It only downsamples overrepresented sources.
SINGLE_EPOCH_MIX = MixTarget(entropy=0.98, max_epochs=1.0, budget=0.8)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, as well as outliers within each language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates that share 80% of their five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII with the session's key. Text length is preserved, so ``n_chars`` remains valid."""
    return pseudonymise(docs, get_pseudonym_key(spark))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, balancing sources as evenly as a single epoch allows."""
    return mix_sources(docs, SINGLE_EPOCH_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``token_ids`` of the full text, and ``n_tokens``."""
    token_ids = BytePairCodec(spark, read_ranks(spark)).encode(col("text"))
    encoded_df = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_each_group),
    ("pseudonyms", replace_personal_data),
    ("source_mixing", balance_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table. Each stage writes a Parquet table that the next one reads."""
    docs = DOCUMENTS.read_spread(spark, sf_dir)
    with publish_job_outputs(spark, output_dir) as version_dir:
        for name, stage in STAGES:
            docs = (version_dir / name).write_table(stage(spark, docs, sf_dir))
    return docs
