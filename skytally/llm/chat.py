"""Format conversations for fine-tuning and parse them back, using only native Spark expressions.

    <|im_start|>user
    first turn<|im_sep|>second turn of the same role<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Every special token starts with `<|`, so that sequence is escaped: texts get a backslash between `<` and `|`, and roles
are URL-encoded. Escaping is lossless and leaves ordinary texts and roles unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.sources.files import checkpoint

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, part, text, loss_spans)` rows.

    Adjacent turns with the same role are merged into one message. `loss_spans` gives the zero-based `start` and the
    `length`, in code points, of each text whose role is in `loss_roles`. To bound task memory, conversations are split
    into parts of `turns_per_part` turn numbers; most have only part 0. A message can span parts, so concatenating the
    parts in order gives the same text regardless of the split. Span offsets are relative to their part. Turn numbers
    and roles are read eagerly to find messages that span parts; texts are shuffled only once.

    Null texts and roles are treated as empty. Turns with a null number come last, in a null part. Ties are broken by
    role and text, and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation.
    Other columns are dropped, and empty input produces empty output.
    """
    turn_struct = F.struct(
        "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    part = F.call_function("div", F.col("turn").cast("bigint"), F.lit(turns_per_part))
    chunked_turns = turns.select(
        "conv_id", part.alias("part"), turn_struct.alias("spoken")
    )
    return (
        chunked_turns.unionByName(
            checkpoint(_find_part_continuations(chunked_turns)),
            allowMissingColumns=True,
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("spoken")).alias("turns"),
            F.max("seams").alias("seams"),
        )
        .withColumn("messages", _merge_adjacent_turns(F.col("turns")))
        .withColumn(
            "fragments", _build_fragments(F.col("messages"), F.col("seams"), loss_roles)
        )
        .select(
            "conv_id",
            "part",
            F.array_join("fragments.text", "").alias("text"),
            _compute_loss_spans(F.col("fragments")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation, with its parts already concatenated, into each turn's `role` and `text`."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(START) + 1)))
        texts = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda turn_text: F.struct(
                role.alias("role"), _unescape(turn_text).alias("text")
            ),
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(text, re.escape(END)), ""), parse_message)
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: _unescape(F.substr(text, span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")


def _find_part_continuations(chunked_turns: DataFrame) -> DataFrame:
    """Find parts with a message that continues from the previous part (`resumed`) or into the next (`unfinished`)."""
    turn_role = F.struct("spoken.turn", "spoken.role")
    window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("part"))
    resumed = F.lag("last_role").over(window) == F.col("first_role")
    unfinished = F.lead("first_role").over(window) == F.col("last_role")
    return (
        chunked_turns.groupBy("conv_id", "part")
        .agg(F.collect_set(turn_role).alias("speakers"))
        .withColumns(
            {
                "first_role": F.array_min("speakers")["role"],
                "last_role": F.array_max("speakers")["role"],
            }
        )
        .select(
            "conv_id",
            "part",
            F.struct(resumed.alias("resumed"), unfinished.alias("unfinished")).alias(
                "seams"
            ),
        )
        .filter(F.col("seams.resumed") | F.col("seams.unfinished"))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        is_same_role = last["role"] == turn["role"]
        texts = F.when(
            is_same_role, F.concat(last["texts"], F.array(turn["text"]))
        ).otherwise(F.array(turn["text"]))
        preceding = F.when(
            is_same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        return F.concat(
            preceding,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _build_fragments(
    messages: Column, continuations: Column, loss_roles: Sequence[str]
) -> Column:
    """Build the formatted text as an array of fragments, each flagged with whether it contributes to the loss."""

    def make_fragment(text: Column, in_loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss).alias("learnt"))

    def format_message(message: Column, message_index: Column) -> Column:
        resumed = continuations["resumed"] & (message_index == 0)
        unfinished = continuations["unfinished"] & (
            message_index + 1 == F.size(messages)
        )

        def format_turn(text: Column, turn_index: Column) -> Column:
            delimiter = F.when(
                (turn_index + 1 < F.size(message["texts"])) | unfinished, SEPARATOR
            ).otherwise(END)
            return F.array(
                make_fragment(_escape(text), message["role"].isin(list(loss_roles))),
                make_fragment(delimiter),
            )

        header = F.when(resumed, "").otherwise(
            F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
        )
        return F.concat(
            F.array(make_fragment(header)),
            F.flatten(F.transform(message["texts"], format_turn)),
        )

    return F.flatten(F.transform(messages, format_message))


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_spans(state: Column, fragment: Column) -> Column:
        length = F.length(fragment["text"])
        span = F.array(F.struct(state["at"].alias("start"), length.alias("length")))
        spans = F.when(fragment["learnt"], F.concat(state["spans"], span)).otherwise(
            state["spans"]
        )
        return F.struct((state["at"] + length).alias("at"), spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("at"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(
        fragments, initial_state, accumulate_spans, lambda state: state["spans"]
    )


def _escape(text: Column) -> Column:
    """Insert a backslash between `<` and `|`, in addition to any already there, so that escaping is reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")
