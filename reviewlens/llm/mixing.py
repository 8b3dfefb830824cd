"""Temperature mixing of sources, in built-in expressions only.

A source's weight is its share of the tokens raised to an exponent: 1 keeps the natural mix, 0 gives all
sources the same weight. The weights are then realised by reading each source in permuted blocks until its
part of the token budget is spent. No step sorts or gathers a source in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from reviewlens.llm.joins import broadcast_if_small
from reviewlens.llm.words import word_count
from reviewlens.operators.ranking import with_running_totals
from reviewlens.sources.storage import materialize

BISECTIONS_PER_PASS = 6
BISECTION_PASSES = 4


@dataclass(frozen=True)
class MixTarget:
    """What the mix should be like.

    ``entropy`` is that of the weights, as a share of the entropy of equal weights. No source is read more
    than ``max_epochs`` times, even if the entropy then falls short. ``budget`` is the number of tokens to draw,
    as a multiple of the corpus. A block holds about ``block_size`` documents.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    block_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.entropy <= 1
            or not 0 < self.budget <= self.max_epochs
            or self.block_size < 1
        ):
            raise ValueError(f"{self} is out of range")


def bisect_exponent(sources: DataFrame, target: MixTarget) -> float:
    """The least exponent at which stored rows of ``tokens`` exceed neither the entropy nor the epochs; else 1.

    Both fall as the exponent rises. One pass over the sources tries all midpoints that the next few halvings
    can reach, and only the border between them comes back.
    """
    exponent = col("exponent")
    tokens = col("tokens")
    mass = F.pow("tokens", "exponent")
    entropy = ln(F.sum(mass)) - exponent * F.sum(mass * ln(tokens)) / F.sum(mass)
    epochs = target.budget * F.sum(tokens) * F.max(mass / tokens) / F.sum(mass)
    too_flat = (entropy > target.entropy * ln(count("*")) + 1e-12) | (
        epochs > target.max_epochs + 1e-12
    )

    high, step = 1.0, 1.0
    for _ in range(BISECTION_PASSES):
        step /= 2**BISECTIONS_PER_PASS
        midpoints = transform(
            sequence(lit(1), lit(2**BISECTIONS_PER_PASS)), lambda k: high - k * step
        )
        tried = (
            sources.filter(tokens > 0)
            .select(tokens, explode(midpoints).alias("exponent"))
            .filter(exponent >= 0)
        )
        allowed = (
            tried.groupBy("exponent")
            .agg(too_flat.alias("too_flat"))
            .filter("NOT too_flat")
        )
        high = allowed.agg(coalesce(F.min(exponent), lit(high))).first()[0]
    return high


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``token_budget`` to stored rows of ``tokens``. Sources without any go."""
    exponent = bisect_exponent(sources, target)
    sources = sources.filter("tokens > 0")
    mass = F.pow("tokens", lit(exponent))
    total_mass, total_tokens = sources.agg(F.sum(mass), F.sum("tokens")).first()
    weight = mass / lit(total_mass)
    wanted = floor(weight * lit(total_tokens) * target.budget + 0.5)
    budget = least(wanted, floor(col("tokens") * target.max_epochs))
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "token_budget": budget}
    )


def build_mix_schedule(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """One row per draw of a document. Sorted by ``position``, every stretch of them has the target mix.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (from 0), ``block``, ``token_offset`` (within the
    source), ``position`` (0 to 1), and the source's ``weight``, ``token_budget`` and ``exponent``. Each epoch permutes
    the blocks, and the documents in each block, anew. A document is drawn if it starts within the budget, so a source
    overshoots by less than one document. The result depends on the seed, and not on row order or partitioning.

    ``tokens`` defaults to the words of the whole ``text``; null or negative counts are 0, and such documents are drawn
    along with their neighbours. Null is a source like any other. Rows that share id and source, null ids included,
    are one document with all their tokens. Other columns are ignored; no rows give no rows.
    """
    tokens = word_count(col("text")) if tokens is None else tokens
    source = col(source_column).cast("string")
    counted = materialize(
        docs.groupBy(col(id_column).alias("doc_id"), source.alias("source"))
        .agg(F.sum(greatest(tokens.cast("long"), lit(0))).alias("n_tokens"))
        .withColumn("source_key", xxhash64("source"))
    )
    sources = counted.groupBy("source_key").agg(
        F.sum("n_tokens").alias("tokens"),
        ceil(count("*") / target.block_size).alias("blocks"),
    )
    weights = broadcast_if_small(
        materialize(compute_source_weights(materialize(sources), target))
    )

    def lot(*columns: str) -> Column:
        return xxhash64(lit(target.seed), *columns)

    block = pmod(lot("doc_id"), "blocks").alias("block")
    blocked = counted.join(weights, "source_key").select(*counted.columns, block)
    every_epoch = explode(
        sequence(lit(0), expr("(token_budget - 1) div tokens").cast("int"))
    )
    readings = materialize(
        blocked.groupBy("source_key", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .join(weights, "source_key")
        .filter("token_budget > 0")
        .withColumn("epoch", every_epoch)
        .withColumn(
            "turn", struct("epoch", lot("source_key", "epoch", "block"), "block")
        )
    )
    readings = (
        with_running_totals(readings, ["source_key"], col("turn"), ["block_tokens"])
        .withColumn("block_offset", col("running_block_tokens") - col("block_tokens"))
        .filter("block_offset <= token_budget")
    )

    in_block = Window.partitionBy("source_key", "block", "epoch").orderBy(
        lot("epoch", "doc_id"), "doc_id"
    )
    offset = col("block_offset") + F.sum("n_tokens").over(in_block) - col("n_tokens")
    return (
        blocked.join(readings, ["source_key", "block"])
        .withColumn("token_offset", offset)
        .filter("token_offset < token_budget OR (epoch + 1) * tokens <= token_budget")
        .withColumn("position", try_divide("token_offset", "token_budget"))
        .select(
            *(
                "doc_id",
                "source",
                "n_tokens",
                "epoch",
                "block",
                "token_offset",
                "position",
            ),
            *("weight", "token_budget", "exponent"),
        )
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Each row, with all its columns, as often as ``mix_schedule`` draws it."""
    schedule = build_mix_schedule(docs, target, tokens, id_column, source_column)
    draws = materialize(
        schedule.select("doc_id", xxhash64("source")).toDF("id", "source_key")
    )
    same_source = xxhash64(docs[source_column].cast("string")) == draws["source_key"]
    return docs.join(
        draws, docs[id_column].eqNullSafe(draws["id"]) & same_source
    ).select(docs["*"])
