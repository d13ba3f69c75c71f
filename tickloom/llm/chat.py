"""Convert a chat service's event log into training text using only built-in Spark functions.

An event has a `conv_id`, the `turn` that it belongs to, a sequence number `seq`, a `kind`, a `role`
and a `text`. The kinds are:

- `message` starts a message in the turn, with its role and initial text;
- `delta` appends streamed text to the message;
- `edit` and `regenerate` overwrite the message's text;
- `delete` removes the message, unless an edit or a regeneration follows.

If the log has a `message_id` column, events are replayed separately for each id, so several
messages in one turn can be streamed concurrently.

Events are partitioned by conversation and sorted in a single shuffle. Long conversations are split
into *parts* with a fixed number of turns to distribute them across tasks; concatenating the parts
gives the full text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    rank,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.operators.lookup import LookupTable
from tickloom.sources.scratch import materialize

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
EVENT_KINDS = ["message", "regenerate", "edit", "delta", "delete"]

# Matches the escape character and the first character of each control token in this and other
# common chat templates: any <|...|> token, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_ESCAPE_PATTERN = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])|\\"
_TURN_PATTERN = (
    f"(?s){re.escape(TURN_START)}(.*?){re.escape(ROLE_END)}(.*?){re.escape(TURN_END)}"
)
_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]


def escape(text: Column) -> Column:
    r"""Escape control tokens by inserting a backslash, as in `<\/s>`, and double backslashes."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text exactly."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def replay_events(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay the event log and return the final state of each message.

    Output columns: `conv_id`, `part`, `turn`, `message` (position in the turn), `role` and `text`.

    Events are applied in `seq` order, nulls first, with ties broken by `EVENT_KINDS` order, role
    and text. Events are deduplicated unless their `seq` is null, and unknown kinds are ignored.
    Null roles and texts become empty strings, a null turn sorts last, and a null `conv_id` is
    treated as its own conversation. Events before a turn's first `message` also form a message.
    Messages in a turn are numbered by their first `seq`, with ties between different ids broken by
    role and text.
    """
    message_id = col("message_id") if "message_id" in events.columns else lit(0)
    normalized_df = events.filter(col("kind").isin(EVENT_KINDS)).select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        *("turn", message_id.alias("message_id"), "seq", "kind"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sort_keys = ["seq", array_position(lit(EVENT_KINDS), col("kind")), "role", "text"]
    event_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(*sort_keys)
    cumulative_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked_df = normalized_df.repartition(*_PART_KEYS).withColumns(
        {
            "step": row_number().over(event_window),
            "first_delivery": rank().over(event_window),
        }
    )
    versioned_events_df = ranked_df.filter(
        "seq IS NULL OR step = first_delivery"
    ).withColumns(
        {
            "message": count_if(col("kind") == "message").over(cumulative_window),
            "version": count_if(col("kind") != "delta").over(cumulative_window),
        }
    )
    versions_df = versioned_events_df.groupBy(*_MESSAGE_KEYS, "message", "version").agg(
        min_by("seq", "step").alias("seq"),
        min_by("role", when(col("role") != "", col("step"))).alias("role"),
        bool_or(col("kind") == "delete").alias("is_deleted"),
        _concat_ordered("text", by="step").alias("text"),
    )
    messages_df = versions_df.groupBy(*_MESSAGE_KEYS, "message").agg(
        min_by("seq", "version").alias("seq"),
        min_by("role", when(col("role").isNotNull(), col("version"))).alias("role"),
        max_by(struct("is_deleted", "text"), "version").alias("last"),
    )
    active_messages_df = messages_df.filter("NOT last.is_deleted").selectExpr(
        *_PART_KEYS, "turn", "seq", "message", "coalesce(role, '') AS role", "last.text"
    )
    turn_window = Window.partitionBy(*_PART_KEYS, "turn").orderBy(
        "seq", "message", "role", "text"
    )
    return active_messages_df.withColumn(
        "message", row_number().over(turn_window)
    ).drop("seq")


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Apply the chat template, returning `n_turns`, `text` and `loss_spans` per conversation part.

    The spans (`start`, exclusive `end`, in code points) cover exactly the escaped message texts of
    `trained_role`, in order.
    """
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    turns_df = messages.select(
        *(*_PART_KEYS, "turn", "message"),
        (col("role") == trained_role).alias("is_trained"),
        length(header).alias("header_chars"),
        concat(header, escape(col("text")), lit(TURN_END)).alias("text"),
    )
    part_window = Window.partitionBy(*_PART_KEYS).orderBy(
        asc_nulls_last("turn"), "message"
    )
    cumulative_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_df = turns_df.withColumn("end", F.sum(length("text")).over(cumulative_window))
    span = struct(
        (col("end") - length("text") + col("header_chars")).alias("start"),
        (col("end") - len(TURN_END)).alias("end"),
    )
    return turns_df.groupBy(*_PART_KEYS).agg(
        count("*").alias("n_turns"),
        _concat_ordered("text", by="end").alias("text"),
        sort_array(collect_list(when(col("is_trained"), span))).alias("loss_spans"),
    )


def format_chats(events: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Replay an event log and render the resulting messages as training text."""
    return render_messages(replay_events(events, turns_per_part))


def parse_turns(text: Column) -> Column:
    """Parse formatted chat text into an array of (`role`, `text`) structs, one per turn."""
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda r, t: struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )


def audit_chats(formatted_chats: DataFrame) -> DataFrame:
    """Parse the formatted parts and compute sizes and SHA-256 digests for each conversation.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_sha256` and
    `loss_chars` cover the unescaped text within the loss spans. Partial digests cannot be merged,
    so unlike formatting, this audit needs each conversation's text to fit in one row. Only
    conversations that extend beyond their first part are shuffled for this.
    """
    parts_df = formatted_chats.withColumn("conv_key", xxhash64("conv_id"))
    multipart_keys = materialize(
        parts_df.filter("NOT part <=> 0").select("conv_key").distinct()
    )
    multipart_keys = LookupTable(multipart_keys, ["conv_key"])
    single_part_df = _compute_digests(
        multipart_keys.join(parts_df, "anti"), by=_PART_KEYS
    ).drop("part")
    return single_part_df.union(
        _compute_digests(multipart_keys.join(parts_df, "semi"), by=["conv_id"])
    )


def _compute_digests(formatted_chats: DataFrame, by: list[str]) -> DataFrame:
    turns = parse_turns(col("text"))
    loss_texts = transform(
        "loss_spans",
        lambda span: unescape(substring("text", span.start + 1, span.end - span.start)),
    )
    parts_df = formatted_chats.withColumn("turns", turns).select(
        *by,
        struct(isnull("part"), "part").alias("place"),
        size("turns").alias("n_turns"),
        expr(
            r"concat_ws('', transform(turns, t -> t.role || '\n' || t.text || '\n')) AS said"
        ),
        array_join(loss_texts, "").alias("trained"),
        length("text").alias("chars"),
    )
    return parts_df.groupBy(*by).agg(
        F.sum("n_turns").alias("n_turns"),
        sha2(_concat_ordered("said", by="place"), 256).alias("turns_sha256"),
        F.sum(length("trained")).alias("loss_chars"),
        sha2(_concat_ordered("trained", by="place"), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def _concat_ordered(column: str, by: str) -> Column:
    return array_join(sort_array(collect_list(struct(by, column)))[column], "")
