"""Jobs that apply the operators to the standard tables of a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from reviewlens.llm.bpe import BytePairCodec, read_ranks
from reviewlens.llm.dialogues import build_participant_examples
from reviewlens.llm.mixing import build_mix_schedule
from reviewlens.llm.near_duplicates import find_near_duplicate_groups
from reviewlens.llm.passage_dedup import remove_repeated_passages
from reviewlens.llm.pseudonyms import pseudonymise_text, get_pseudonym_key
from reviewlens.llm.quality import BASE_COUNTS, evaluate_quality
from reviewlens.llm.shingle_sketches import SimilarityConfig
from reviewlens.llm.tables import CONVERSATIONS, DOCUMENTS, PAGES
from reviewlens.llm.warc import read_archives, write_archives
from reviewlens.sources.versions import publish_job_outputs

CLOSE_WORDING = SimilarityConfig(shingle_words=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sampling schedule with a corpus-sized token budget, rebalancing sources with at most four epochs each."""
    return build_mix_schedule(DOCUMENTS.read_spread(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and score its quality within its language and source."""
    quality = evaluate_quality(DOCUMENTS.read_spread(spark, data_dir))
    return quality.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "distance")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping only the first occurrence of each in the corpus."""
    return remove_repeated_passages(DOCUMENTS.read_spread(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by pseudonyms, along with the replacement spans."""
    pseudonymised = pseudonymise_text(col("text"), get_pseudonym_key(spark)).alias(
        "replaced"
    )
    docs = DOCUMENTS.read_spread(spark, data_dir).select("doc_id", pseudonymised)
    return docs.select("doc_id", "replaced.*").withColumn("n_replaced", size("spans"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and checksums for both directions."""
    codec = BytePairCodec(spark, read_ranks(spark, tokenizer_dir))
    checksums = codec.checksums(codec.encode(col("text"))).alias("checked")
    return (
        DOCUMENTS.read_spread(spark, data_dir)
        .select("doc_id", checksums)
        .select("doc_id", "checked.*")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on three-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        DOCUMENTS.read_spread(spark, data_dir), CLOSE_WORDING
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a loss mask of the spans to train on."""
    return build_participant_examples(CONVERSATIONS.read(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC files, then read them back and return the record metadata."""
    with publish_job_outputs(spark, output_dir) as version:
        write_archives(PAGES.read(spark, data_dir), version / "archives")
    return read_archives(version / "archives", with_payloads=False).drop("url")
