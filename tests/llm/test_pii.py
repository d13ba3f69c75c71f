"""Test PII detection against reference regexes and held-out examples. All PII here is synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_corpus_df,
    get_query_plan,
    read_table_rows,
)
from tests.support import assert_same_rows, create_df, collect_records
from tickloom.llm import queries
from tickloom.llm.pii import redaction
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.pii.model import PiiModel, starter_model, train_pii_model
from tickloom.llm.pii.redaction import detect_pii, redact


def digits(value):
    return [int(character) for character in reversed(value) if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(digits(value))
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def expected_rule_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def as_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return starter_model(spark)


def test_query_matches_rules_without_python_udfs_or_shuffle(spark, market_dir, capsys):
    result_df = queries.personal_data_spans(spark, market_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|RDD", get_query_plan(result_df, capsys)
    )
    texts = dict(read_table_rows(market_dir, "documents", "doc_id", "text"))
    actual = collect_records(result_df)
    assert len(actual) == len(texts)
    for row in actual:
        spans = expected_rule_spans(texts[row["doc_id"]])
        labels = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(labels).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert [label for label in row["spans"].split(",") if label in labels] == labels
        if not re.search("[0-9]{3}|@|[0-9][.][0-9]+[.][0-9]", texts[row["doc_id"]]):
            assert not row["spans"]


def test_rule_spans_match_reference_on_adversarial_and_very_long_texts(spark, model):
    rng = Random(11)
    fragments = [
        *"0129.-+@ (),é😀a",
        "255",
        "1.2.",
        "a@b.c",
        "4111 1111 1111 1111",
        "+49 30 123456",
    ]
    texts = [
        "".join(rng.choices([*fragments, "\n"], k=rng.randrange(400)))
        for _ in range(300)
    ]
    texts += [
        "".join(rng.choices(fragments, k=60_000)),
        "1 " * 20_000,
        "a@" + "b." * 20_000,
    ]
    texts += [text for _, text in EDGE_CASE_ROWS]
    actual = collect_records(
        detect_pii(create_corpus_df(spark, list(enumerate(texts))), model)
    )
    assert len(actual) == len(texts)
    for row in actual:
        rule_spans = as_tuples(span for span in row["spans"] if span["by_rule"])
        assert sorted(rule_spans) == sorted(expected_rule_spans(texts[row["doc_id"]]))


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = collect_records(generate_synthetic_examples(spark, size=1_500, seed=99))
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, example["text"]) for doc_id, example in enumerate(examples)],
    )
    predictions = collect_records(detect_pii(docs, model))
    model_only_rows = [
        row for row in predictions if not any(span["by_rule"] for span in row["spans"])
    ]
    predicted_pii_ids = {row["doc_id"] for row in model_only_rows if row["spans"]}
    true_pii_ids = {
        row["doc_id"] for row in model_only_rows if examples[row["doc_id"]]["spans"]
    }
    assert len(predicted_pii_ids & true_pii_ids) >= 0.95 * max(
        len(true_pii_ids), len(predicted_pii_ids)
    )


def test_redaction_uses_format_and_context(spark, model):
    cases = {
        "Write to jo.ng@example.org or jo [at] example [dot] org.": "Write to [EMAIL] or [EMAIL].",
        "é😀 reach us on (202) 555-0143, any time": "é😀 reach us on [PHONE], any time",
        "+1 (202) 555-0143 4111111111111111": "[PHONE] [CARD]",
        "Please call 2025550143 today": "Please call [PHONE] today",
        "They were born 1984-03-12 in a town": "They were born [BIRTH_DATE] in a town",
        "from 10.0.0.1 and 2001:db8::8a2e:370\n"
        * 3_000: "from [IP] and [IP]\n"
        * 3_000,
        "1.2.3.4@example.org": "[EMAIL]",
    }
    unchanged = [
        "Your order 2025550143 has shipped",
        "Version 2.0 was released 1984-03-12 at 10:30:45 for $120000000",
        "a" * 300_000 + " 1",
        "7" * 300_000,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    pairs = [*cases.items(), *zip(unchanged, unchanged)]
    rows = [(doc_id, text, 0) for doc_id, (text, _) in enumerate(pairs)]
    docs = create_corpus_df(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars bigint")
    redacted_df = redact(docs, model)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, (_, text) in enumerate(pairs)
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize("gap", [" ", "\n"], ids=["one_line", "cues_end_lines"])
def test_redacts_pii_at_every_offset_in_long_text(spark, model, gap):
    # The email address, IBAN, birth date and phone number are synthetic.
    pii_values = ["jo [at] example [dot] org", "GB29 NWBK 6016 1331 9268 19"]
    pii_values += ["1984-03-12", "2025550143"]
    template = f" mail {{}} or use {{}} if born{gap}{{}} and call{gap}{{}} today"
    raw_text = template.format(*pii_values)
    redacted_text = template.format("[EMAIL]", "[IBAN]", "[BIRTH_DATE]", "[PHONE]")
    offsets = range(len(raw_text))
    num_copies = 20_000 // len(raw_text) + 1
    docs = create_corpus_df(
        spark, [(offset, "x" * offset + raw_text * num_copies) for offset in offsets]
    )
    texts = {row["doc_id"]: row["text"] for row in collect_records(redact(docs, model))}
    assert [
        sum(text.count(value) for text in texts.values()) for value in pii_values
    ] == [0, 0, 0, 0]
    assert [
        offset
        for offset in offsets
        if texts[offset] != "x" * offset + redacted_text * num_copies
    ] == []


def test_chunked_scan_matches_full_text_scan(spark, model, monkeypatch):
    rng = Random(5)
    # Concatenate synthetic sentences so that each provides context for its neighbours.
    sentences = [
        row["text"]
        for row in collect_records(
            generate_synthetic_examples(spark, size=1_000, seed=7)
        )
    ]
    texts = [
        separator.join(rng.choices(sentences, k=400))
        for separator in [" ", ", ", "\n", "😀"] * 4
    ]
    texts += [text.replace("\n", " ") for text in texts]
    docs = create_corpus_df(spark, list(enumerate(texts)))

    def detect_and_redact():
        result_df = detect_pii(docs, model).join(redact(docs, model), "doc_id")
        return {row["doc_id"]: row for row in collect_records(result_df)}

    chunked = detect_and_redact()
    monkeypatch.setattr(redaction, "_PIECES", "array(text)")
    unchunked = detect_and_redact()
    assert [
        doc_id for doc_id in range(len(texts)) if chunked[doc_id] != unchunked[doc_id]
    ] == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert PiiModel.load(spark, str(tmp_path)) == model


def test_training_rejects_too_few_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        train_pii_model(generate_synthetic_examples(spark, size=1))
