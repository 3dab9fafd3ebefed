"""Render conversations as training examples from each participant's perspective, using built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from cupel.llm.columns import null_safe_key
from cupel.operators.joins import lookup_join
from cupel.operators.ordering import add_running_total
from cupel.sources.scratch import materialize

# Fixed overhead added to each turn's size, so that a part can't hold an unbounded number of empty turns.
_TURN_OVERHEAD_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around each turn. The default is ChatML."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user_before_name: str = "<|im_start|>user name="
    user_after_name: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    unknown_name: str = "unknown"


CHATML = ChatTemplate()


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    system_role: str = "system",
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. Every `role` except `system_role` is
    a participant. The result has `conv_id`, `speaker`, `part`, `n_turns`, `text` and `loss_spans`: the zero-based
    `start` and `end` character offsets of the speaker's messages, including the end-of-turn marker. Spans are
    computed from lengths, so markup inside a turn can't shift them. In names, characters other than letters, digits
    and `.-` are replaced with `_`.

    A conversation produces one row per speaker, with `part` 0, unless it exceeds about `part_chars`. Longer ones are
    split at turn boundaries so that no task holds all of one. Concatenating the texts in `part` order restores it.

    Turns are ordered by `turn`, `role` and `text`, nulls first, and duplicate rows are kept. Null text is treated as
    empty. A null role is rendered as a user of unknown name and gets no perspective. Turns with a null `conv_id` form
    one conversation. A conversation without participants is rendered once, with a null `speaker` and no spans.
    """
    text = coalesce("text", lit(""))
    size = (length(text) + _TURN_OVERHEAD_CHARS).alias("size")
    sized_turns = turns.select(
        "conv_id",
        null_safe_key("conv_id").alias("key"),
        "turn",
        "role",
        text.alias("text"),
        size,
    )
    length_flags = sized_turns.groupBy("key").agg(
        (F.sum("size") > part_chars).alias("too_long")
    )
    oversized_keys = materialize(length_flags.filter("too_long"))
    flagged_turns = lookup_join(sized_turns, oversized_keys, "key")
    views = _build_full_views(flagged_turns.filter("too_long IS NULL"), system_role)
    if not oversized_keys.isEmpty():
        views = views.unionByName(
            _build_chunked_views(
                materialize(flagged_turns.filter("too_long")), system_role, part_chars
            )
        )
    return _render_views(views, template, system_role)


def _build_full_views(turns: DataFrame, system_role: str) -> DataFrame:
    participants = array_distinct(
        F.filter("turns.role", lambda role: role != system_role)
    )
    return _collect_turns(turns.withColumn("part", lit(0).cast("long"))).withColumn(
        "speaker", explode_outer(participants)
    )


def _build_chunked_views(
    turns: DataFrame, system_role: str, part_chars: int
) -> DataFrame:
    with_running_size = add_running_total(
        turns, ["key"], ["turn", "role", "text"], "size"
    )
    parts = _collect_turns(
        with_running_size.withColumn("part", expr(f"(running - size) div {part_chars}"))
    )
    participants = (
        turns.filter(col("role") != system_role)
        .select("key", col("role").alias("speaker"))
        .distinct()
    )
    return lookup_join(
        materialize(parts), materialize(participants), "key", keys_like=turns
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    return turns.groupBy("key", "conv_id", "part").agg(sorted_turns.alias("turns"))


def _render_views(
    views: DataFrame, template: ChatTemplate, system_role: str
) -> DataFrame:
    def build_message(turn: Column) -> Column:
        name = coalesce(
            regexp_replace(turn["role"], r"[^\p{L}\p{M}\p{N}.-]", "_"),
            lit(template.unknown_name),
        )
        is_speaker = coalesce(turn["role"] == col("speaker"), lit(False))
        header = (
            when(is_speaker, template.assistant)
            .when(turn["role"] == system_role, template.system)
            .otherwise(
                concat(
                    lit(template.user_before_name), name, lit(template.user_after_name)
                )
            )
        )
        body = concat(turn["text"], lit(template.end_of_turn))
        return struct(
            header.alias("header"), body.alias("body"), is_speaker.alias("is_own")
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["chars"] + length(message["header"])
        end = start + length(message["body"])
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_own"], with_span).otherwise(acc["spans"])
        return struct(
            (end + len(template.separator)).alias("chars"), spans.alias("spans")
        )

    initial_state = struct(
        lit(0).alias("chars"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    rendered_messages = transform(
        "messages",
        lambda msg: concat(msg["header"], msg["body"], lit(template.separator)),
    )
    return views.withColumn("messages", transform("turns", build_message)).select(
        "conv_id",
        "speaker",
        "part",
        F.size("messages").alias("n_turns"),
        array_join(rendered_messages, "").alias("text"),
        aggregate("messages", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )
