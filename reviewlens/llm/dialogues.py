"""Chat formatting that renders each conversation once per participant, with that participant as the assistant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
)

from reviewlens.functions.arrays import bind
from reviewlens.llm.joins import broadcast_if_small
from reviewlens.llm.words import null_to_empty
from reviewlens.operators.ranking import with_running_totals
from reviewlens.sources.storage import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``start``, a header line, the message text, ``end`` and a newline.

    The ``system`` speaker is not a participant. A rendered example contains at most ``max_messages`` messages.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    max_messages: int = 1024

    def __post_init__(self):
        if min(len(self.start), len(self.end)) < 2 or self.max_messages < 1:
            raise ValueError(f"{self} is out of range")


def build_participant_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Build one training example per conversation and participant.

    The participant's messages get the header ``assistant``, and other participants' ``user name=<speaker>``. The output
    columns are ``conv_id``, ``part``, ``speaker``, ``text``, ``n_messages``, ``mask`` and ``trained_chars``. The loss
    mask lists the spans to train on as zero-based code point offsets: the text of each of the participant's messages,
    including its end marker.

    Conversations longer than ``max_messages`` are split into parts, numbered from 0, each rendered for its own
    speakers; no message is dropped or truncated. Markers inside names and texts are escaped with a space to prevent
    message injection. Messages are ordered by turn (nulls first), then speaker and text. Duplicate rows are removed.
    Null text is treated as empty, a null or blank speaker becomes ``unknown``, and rows with a null id form one
    conversation. System messages alone produce no example. Other columns are ignored; empty input gives empty output.
    """
    speaker = nullif(trim(col(speaker_column).cast("string")), lit(""))
    message = struct(
        col(turn_column).alias("turn"),
        coalesce(speaker, lit(UNKNOWN_SPEAKER)).alias("speaker"),
        null_to_empty(col(text_column)).alias("text"),
    )
    parts = (
        _split_long_conversations(
            turns.select(col(id_column).alias("conv_id"), message.alias("message")),
            template.max_messages,
        )
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set("message")).alias("messages"))
    )
    participants = array_remove(array_distinct("messages.speaker"), template.system)
    rendered = transform(
        "messages", lambda msg: _render_message(msg, col("speaker"), template)
    )
    trained_chars = aggregate("rendered.trained", lit(0), lambda acc, x: acc + x)
    return (
        parts.withColumn("speaker", explode(participants))
        .withColumn("rendered", rendered)
        .select(
            "conv_id",
            "part",
            "speaker",
            concat_ws("", "rendered.text").alias("text"),
            size("rendered").alias("n_messages"),
            _build_loss_mask(col("rendered")).alias("mask"),
            trained_chars.alias("trained_chars"),
        )
    )


def _split_long_conversations(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add each message's ``part``. Only oversized conversations are ranked, range-partitioned across tasks."""
    keyed = messages.withColumn("key", to_json(array("conv_id")))
    oversized_keys = materialize(
        keyed.groupBy("key").count().filter(col("count") > max_messages).select("key")
    )
    if oversized_keys.isEmpty():
        return messages.withColumn("part", lit(0))

    oversized_keys = broadcast_if_small(oversized_keys)
    deduplicated = materialize(
        keyed.join(oversized_keys, "key", "left_semi")
        .distinct()
        .withColumn("one", lit(1))
    )
    ranked = with_running_totals(deduplicated, ["key"], col("message"), ["one"])
    split = ranked.select(
        "conv_id",
        "message",
        expr(f"int((running_one - 1) div {max_messages})").alias("part"),
    )
    return split.union(
        keyed.join(oversized_keys, "key", "left_anti").select(
            "conv_id", "message", lit(0)
        )
    )


def _render_message(
    message: Column, assistant: Column, template: ChatTemplate
) -> Column:
    """Return the rendered ``text`` and ``trained``, the number of characters to train on before the final newline."""

    def escape_markers(text: Column) -> Column:
        for marker in (template.start, template.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    is_assistant = message["speaker"] == assistant
    name = escape_markers(regexp_replace(message["speaker"], r"(?U)\s", "_"))
    header = (
        when(is_assistant, "assistant")
        .when(message["speaker"] == template.system, "system")
        .otherwise(concat(lit("user name="), name))
    )

    def apply_template(body: Column) -> Column:
        text = concat(lit(template.start), header, lit("\n"), body, lit("\n"))
        return struct(
            text.alias("text"),
            when(is_assistant, F.length(body)).otherwise(0).alias("trained"),
        )

    return bind(
        concat(escape_markers(message["text"]), lit(template.end)), apply_template
    )


def _build_loss_mask(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        length = acc["length"] + F.length(message["text"])
        span = struct(
            (length - 1 - message["trained"]).alias("start"), (length - 1).alias("end")
        )
        spans = when(
            message["trained"] > 0, concat(acc["spans"], array(span))
        ).otherwise(acc["spans"])
        return struct(length.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start int, end int>>").alias("spans"),
    )
    return aggregate(rendered, initial, accumulate_spans)["spans"]
