"""Test event log replay and chat format round trips. All conversations are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import create_corpus_df, get_query_plan
from tests.support import assert_same_rows, create_df, group_records, collect_records
from tickloom.llm import chat

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
CONTROL_TOKENS = [
    chat.TURN_START,
    chat.ROLE_END,
    chat.TURN_END,
    "</s>",
    "<s>",
    "[INST]",
    "<<SYS>>",
]


def expected_audit_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def generate_adversarial_text(rng):
    return "".join(
        rng.choices([*CONTROL_TOKENS, *"\\<|[/s>\né😀 $1"], k=rng.randrange(8))
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", ""),
        (1, 1, 3, "delta", None, "Go "),
        (1, 1, 4, "delta", None, "away"),
        (1, 0, 5, "edit", None, "Hello"),
        (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "Hi "),
        (1, 1, 7, "delta", None, "Hi "),
        (1, 1, 8, "delta", None, "</s>"),
        (1, 2, 9, "message", "user", "oops"),
        (1, 2, 10, "delete", None, None),
        (1, 2, 11, "typing", None, "ignored"),
    ]
    (formatted,) = collect_records(
        chat.format_chats(create_corpus_df(spark, events[::-1], EVENT_SCHEMA))
    )
    assert formatted["text"] == (
        "<|im_start|>user<|im_sep|>Hello<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>Hi <\/s><|im_end|>"
    )
    loss_texts = [
        formatted["text"][span["start"] : span["end"]]
        for span in formatted["loss_spans"]
    ]
    assert loss_texts == [r"Hi <\/s>"]


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_random_event_logs_match_sequential_replay(spark, turns_per_part):
    rng, events, expected = Random(12), [], []
    turn_counts = {None: 2, 0: 400} | {
        conv_id: rng.randrange(1, 9) for conv_id in range(1, 60)
    }
    for conv_id, num_turns in turn_counts.items():
        turns = []
        for turn in range(num_turns):
            role = rng.choice(["user", "assistant", generate_adversarial_text(rng)])
            text = ""
            update_kinds = rng.choices(
                ["delta", "delta", "edit", "regenerate"], k=rng.randrange(5)
            )
            for kind in ["message", *update_kinds]:
                event_text = generate_adversarial_text(rng)
                text = text + event_text if kind == "delta" else event_text
                num_deliveries = rng.choice([1, 1, 2])
                events += [
                    (conv_id, turn, len(events), kind, role, event_text)
                ] * num_deliveries
            turns.append((role, text))
        expected.append(expected_audit_row(conv_id, turns))
    rng.shuffle(events)
    formatted_df = chat.format_chats(
        create_corpus_df(spark, events, EVENT_SCHEMA), turns_per_part
    )
    assert_same_rows(chat.audit_chats(formatted_df).drop("formatted_chars"), expected)
    assert formatted_df.agg(F.max("n_turns")).first()[0] == turns_per_part


def test_interleaved_messages_are_replayed_independently(spark):
    events = [
        (1, 0, 1, "message", "tool", "4", "z"),
        (1, 0, 2, "message", "assistant", "Let ", "y"),
        (1, 0, 3, "delta", None, "2", "z"),
        (1, 0, 4, "message", "user", "gone", None),
        (1, 0, 5, "delta", None, "me see", "y"),
        (1, 0, 6, "delete", None, None, None),
        (1, 1, 7, "message", "user", "b", "w"),
        (1, 1, 7, "message", "user", "a", "x"),
    ]
    messages_df = chat.replay_events(
        create_corpus_df(spark, events * 2, f"{EVENT_SCHEMA}, message_id string")
    )
    expected = [(0, 1, "tool", "42"), (0, 2, "assistant", "Let me see")]
    expected += [(1, 1, "user", "a"), (1, 2, "user", "b")]
    assert_same_rows(messages_df.select("turn", "message", "role", "text"), expected)


def test_audit_reshuffles_only_long_conversations(spark, capsys):
    formatted_df = chat.format_chats(
        create_df(spark, EVENT_SCHEMA, [(1, 0, 0, "delta", "user", "hi")])
    )
    plan = get_query_plan(chat.audit_chats(formatted_df), capsys)
    exchanges = re.findall("Exchange hashpartitioning.*", plan)
    assert ["part#" in exchange for exchange in exchanges] == [True, False, True]


def test_handles_nulls_ties_and_very_long_messages(spark):
    long_text = "word " * 400_000
    rows = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    rows += [(1, None, None), (2, "assistant", long_text)]
    events = [(1, turn, None, "message", role, text) for turn, role, text in rows]
    audit_df = chat.audit_chats(
        chat.format_chats(create_corpus_df(spark, events, EVENT_SCHEMA))
    )
    turns = [("user", text) for text in "aab"]
    turns += [("", ""), ("assistant", long_text), ("user", "last")]
    assert_same_rows(audit_df.drop("formatted_chars"), [expected_audit_row(1, turns)])


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = Random(13)
    texts_df = create_df(
        spark, "text string", [(generate_adversarial_text(rng),) for _ in range(3_000)]
    )
    escaped_df = texts_df.withColumn("escaped", chat.escape(col("text")))
    for row in collect_records(
        escaped_df.withColumn("back", chat.unescape(col("escaped")))
    ):
        assert row["back"] == row["text"]
        assert not any(token in row["escaped"] for token in CONTROL_TOKENS)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    formatted_df = chat.format_chats(
        create_df(spark, EVENT_SCHEMA, [(1, 0, 0, "delta", "user", "hi")])
    )
    plan = get_query_plan(formatted_df, capsys)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert list(group_records(formatted_df, ["conv_id", "n_turns"])) == [(1, 1)]
