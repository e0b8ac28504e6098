"""Chat formatting by perspective rotation: each conversation yields one training sample per participant.

In a participant's sample, their turns get the assistant role, other participants are named users, and the loss mask
covers only the participant's own turns. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from formbook.llm.frames import broadcast_if_small, with_row_index
from formbook.operators.merge import with_lookup
from formbook.operators.ranking import weight_below
from formbook.sources.scratch import materialize

UNKNOWN_SPEAKER = "unknown"

_PREFIX_SUM_BLOCK_ROWS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start``, a header line, the text, ``end`` and a newline. Defaults to ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"

    def defused(self, text: Column) -> Column:
        """Escape start and end markers in the text by inserting a space, so they can't open or close a message."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def opening(self, speaker: Column, is_own: Column) -> Column:
        """Return the message prefix: the start marker and header line."""
        name = self.defused(regexp_replace(speaker, r"\s", "_"))
        role = when(speaker == self.system_speaker, "system").when(is_own, "assistant")
        return concat(
            lit(self.start), role.otherwise(concat(lit("user name="), name)), lit("\n")
        )

    def size(self, is_own: bool) -> Column:
        """Return the rendered character count of a row's ``speaker`` and ``text``, in their own or another's sample."""
        prefix = self.opening(col("speaker"), lit(is_own))
        return length(prefix).cast("long") + length("text") + len(self.end) + 1


def _collect_sorted_messages() -> Column:
    return sort_array(collect_list(struct("turn", "speaker", "text"))).alias("messages")


def _build_single_chunk(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return ``conv_id``, ``speaker``, ``offset`` and ``messages`` for conversations known to fit in one chunk."""
    participants = array_remove(
        array_distinct(col("messages.speaker")), template.system_speaker
    )
    conversations = messages.groupBy("conv_id").agg(_collect_sorted_messages())
    return conversations.withColumn("speaker", explode_outer(participants)).withColumn(
        "offset", lit(0).cast("long")
    )


def _with_prefix_sum(
    df: DataFrame, group_cols: list[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum within each group, without loading a whole group into one task."""
    # Wrapping the keys in a struct makes the join null-safe.
    summed = weight_below(
        df.withColumn("group", struct(*group_cols)),
        ["group"],
        order_col,
        value_col,
        _PREFIX_SUM_BLOCK_ROWS,
    )
    return summed.select(*df.columns, col("weight_below").alias("before"))


def _split_into_chunks(
    messages: DataFrame, template: ChatTemplate, chunk_characters: int
) -> DataFrame:
    """Split conversations of any length into chunks with the same schema as ``_build_single_chunk``.

    Chunk boundaries come from a baseline rendering with no assistant, so all participants share them. A participant's
    offset is the baseline offset minus the characters saved by using the assistant header on their earlier turns.
    """
    indexed = with_row_index(
        messages, "place", ["conv_id"], ["turn", "speaker", "text"]
    )
    indexed = _with_prefix_sum(
        indexed.withColumn("size", template.size(is_own=False)),
        ["conv_id"],
        "place",
        "size",
    )
    chunked = materialize(
        indexed.withColumn("chunk", expr(f"before div {chunk_characters}")), "turns"
    )

    chunk_keys = ["conv_id", "chunk"]
    non_system = chunked.filter(col("speaker") != template.system_speaker)
    savings = non_system.groupBy(*chunk_keys, "speaker").agg(
        F.sum(col("size") - template.size(is_own=True)).alias("saved")
    )
    chunk_starts = chunked.groupBy(*chunk_keys).agg(F.min("before").alias("start"))
    speaker_chunks = with_lookup(
        chunk_starts, non_system.select("conv_id", "speaker").distinct(), ["conv_id"]
    )
    speaker_chunks = materialize(
        with_lookup(speaker_chunks, savings, [*chunk_keys, "speaker"]).fillna(
            {"saved": 0}
        ),
        "perspectives",
    )
    cumulative_savings = _with_prefix_sum(
        speaker_chunks, ["conv_id", "speaker"], "chunk", "saved"
    )
    offsets = cumulative_savings.selectExpr(
        *chunk_keys, "speaker", "start - before AS offset"
    )
    return with_lookup(
        offsets,
        chunked.groupBy(*chunk_keys).agg(_collect_sorted_messages()),
        chunk_keys,
    ).drop("chunk")


def _loss_spans(messages: Column, offset: Column, template: ChatTemplate) -> Column:
    """Return the character span of each ``own`` message's text and end marker. ``messages`` starts at ``offset``."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.offset + length(message.opening)
        end = start + length(message.text) + len(template.end)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return struct(
            (end + 1).alias("offset"),
            when(message.own, with_span).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial = struct(offset.alias("offset"), empty_spans.alias("spans"))
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc.spans)


def render_per_speaker(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    chunk_characters: int = 1 << 18,
    id_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation from every participant's perspective, as one or more rows per participant.

    Returns ``conv_id``, ``speaker``, ``offset``, ``n_turns``, ``text`` and ``loss_spans``. ``offset`` is the number of
    characters before the row; concatenating a participant's texts in that order gives the full conversation. Loss
    spans cover the speaker's own texts and end markers, as zero-based, end-exclusive character ranges into the full
    conversation.

    Each row contains the turns that start within one ``chunk_characters`` window, so no task loads a long conversation
    in full. The chunk size affects neither the rendered conversations nor their masks. System messages are excluded
    from the loss mask, and a conversation with only system messages is rendered once, with a null speaker.

    Turns are sorted by turn number, nulls first, with ties broken by speaker and text. Duplicate rows become duplicate
    messages. Null text is treated as empty, long text is never split, a null speaker becomes ``unknown``, and rows with
    a null id form one conversation. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if chunk_characters < 1:
        raise ValueError("chunk_characters must be at least 1")
    messages = turns.select(
        col(id_column).alias("conv_id"),
        col(order_column).alias("turn"),
        coalesce(col(speaker_column).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        template.defused(coalesce(col(text_column).cast("string"), lit(""))).alias(
            "text"
        ),
    )
    sizes = messages.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(template.size(is_own=False)).alias("size")
    )
    long_ids = broadcast_if_small(
        sizes.filter(col("size") > chunk_characters).select("long_id")
    )
    if long_ids.isEmpty():
        chunks = _build_single_chunk(messages, template)
    else:
        is_long = col("conv_id").eqNullSafe(col("long_id"))
        short_df, long_df = (
            messages.join(long_ids, is_long, how) for how in ("left_anti", "left_semi")
        )
        chunks = _build_single_chunk(short_df, template).unionByName(
            _split_into_chunks(long_df, template, chunk_characters)
        )

    def assign_role(message: Column) -> Column:
        is_own = message.speaker == col("speaker")
        prefix = template.opening(message.speaker, is_own)
        return struct(
            prefix.alias("opening"), message.text.alias("text"), is_own.alias("own")
        )

    suffix = lit(f"{template.end}\n")
    rendered = transform(
        "messages", lambda message: concat(message.opening, message.text, suffix)
    )
    return chunks.withColumn("messages", transform("messages", assign_role)).select(
        "conv_id",
        "speaker",
        "offset",
        F.size("messages").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        _loss_spans(col("messages"), col("offset"), template).alias("loss_spans"),
    )
