"""Test the SQL parsers against the standard library. All malformed input is synthetic."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from math import isfinite
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.samples import RAW_PAYLOADS, TIME_TEXTS
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    create_df,
    collect_records,
    collect_tuples,
)
from tickloom.functions.times import format_time, parse_time, utc_date
from tickloom.operators.validation import Whitelist
from tickloom.plans.queries import publish_ticks_as_json
from tickloom.plans.silver import load_vendor_files
from tickloom.sources.layers import SILVER, TICK_COLUMNS
from tickloom.sources.messages import (
    decode_messages,
    extract_message_fields,
    blank_canonical_values,
)
from tickloom.sources.scratch import new_scratch_table
from tickloom.sources.streams import MESSAGE_SCHEMA, from_kafka_records
from tickloom.sources.vendor_files import (
    HiddenFileError,
    validate_lines,
    read_lines,
    read_numbered_lines,
)
from tickloom.streaming.ingest import ingest_vendor_files
from tickloom.streaming.run import StreamRun

TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
)
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
STANDARD_JSON_PREFIX = (
    '{"timestamp": "2025-03-24T04:01:02Z", "symbol": "A: ,", "price": 10.25, "volume": 30,'
    '"exchange":"NSE","data_source":""'
)


def generate_mutations(text, alphabet, count):
    rng = Random(3)
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(mutated) + 1)
            stop = start + rng.choice([0, 1, 1, 3, 7])
            mutated = mutated[:start] + rng.choice(["", *alphabet]) + mutated[stop:]
        yield mutated


def epoch_micros(text):
    if not re.fullmatch(TIMESTAMP_PATTERN, text):
        return None
    try:
        time = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (time.replace(tzinfo=time.tzinfo or UTC) - at("1970-01-01")) // timedelta(
        microseconds=1
    )


def refuse(constant):
    raise ValueError(constant)


def decode(payload):
    """Return (price, volume) for a valid payload, or the rejection reason for an invalid one."""
    try:
        message = json.loads((payload or b"").decode(), parse_constant=refuse)
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "not_json"
    if not isinstance(message, dict):
        return "not_object"
    for key in ("symbol", "price"):
        if key not in message:
            return f"missing_{key}"
    price = message["price"]
    volume = message.get("volume", 0)
    if not re.fullmatch(NUMBER_PATTERN, str(price)) or not isfinite(float(price)):
        return "bad_price"
    volume_pattern = r"[+-]?\d+" if isinstance(volume, str) else NUMBER_PATTERN
    if (
        not re.fullmatch(volume_pattern, str(volume))
        or not -(2**63) <= int(volume) < 2**63
    ):
        return "bad_volume"
    return float(price), int(volume)


def test_timestamp_parsing_matches_standard_library(spark):
    texts = [
        *TIME_TEXTS,
        *generate_mutations("2024-02-29T23:59:58.123456+05:30", "0139:-+.TZ ", 5_000),
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    parsed = df.selectExpr("text", f"unix_micros({parse_time('text')})")
    assert_same_rows(parsed, [(text, epoch_micros(text)) for text in texts])


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20))
def test_timestamp_formatting_round_trips(spark, times):
    times = [*times, datetime(2025, 3, 9, 2, 30)]
    df = create_df(
        spark, "time timestamp", [(time.replace(tzinfo=UTC),) for time in times]
    )
    formatted = df.selectExpr("time", f"{format_time('time')} AS text")
    actual = formatted.selectExpr(
        "text", f"{parse_time('text')} = time", utc_date("time")
    )
    assert_same_rows(
        actual, [(f"{time.isoformat()}Z", True, time.date()) for time in times]
    )


@pytest.fixture(scope="module")
def mangled_messages(spark):
    seed_payloads = [
        '{"symbol":"A","price":"12.5","volume":30.5,"x":[{}]}',
        '{"price":1,"symbol":false,"volume":"7"}',
        STANDARD_JSON_PREFIX + ',"x":"y","n":1.5}',
        # JSON injection attempts that try to escape the array wrapping payloads during parsing.
        '{"symbol":"A","price":1}],"items":[{"symbol":"B","price":2}',
        '1],"corrupt":null,"items":[{"seal":""},{"symbol":"B","price":2}',
    ]
    suffixes = [
        b"}",
        b"}}",
        b',"price":7}',
        b',"pr\\u0069ce":7}',
        b',"x":"\xff"}',
        b',"x":01}',
    ]
    payloads = [
        *RAW_PAYLOADS,
        *map(str.encode, seed_payloads),
        *(STANDARD_JSON_PREFIX.encode() + suffix for suffix in suffixes),
        b'{"symbol":"A","price":1,"volume":9223372036854775807}',
        b'{"symbol":"A","price":1,"trace":"' + b"\\n>" * 20_000 + b'"}',
        *(
            text.encode()
            for seed in seed_payloads
            for text in generate_mutations(seed, '"\\{}[],:.-e09 \t', 8_000)
        ),
    ]
    rows = [
        (message_id, at("2025-03-24"), payload)
        for message_id, payload in enumerate(payloads)
    ]
    return create_df(spark, MESSAGE_SCHEMA, rows)


def test_payload_validation_matches_strict_json_parser(mangled_messages):
    for row in collect_records(decode_messages(mangled_messages)):
        assert (row["reason"] or (row["price"], row["volume"])) == decode(
            row["payload"]
        ), row


def test_string_and_timestamp_fields_match_strict_json_parser(mangled_messages):
    accepted = decode_messages(mangled_messages).filter("reason IS NULL")
    for row in collect_records(
        accepted.selectExpr("*", "unix_micros(timestamp) AS micros")
    ):
        message = json.loads(row["payload"])
        assert row["micros"] == epoch_micros(str(message.get("timestamp"))), row
        for key in ("symbol", "exchange", "data_source"):
            if isinstance(message.get(key), str | None):
                assert row[key] == message.get(key), row


def test_unquoted_numbers_preserve_source_text_and_precision(spark):
    volumes = {
        "1.50": 1,
        "1e2": 100,
        "-0": 0,
        "-2.5E+0": -2,
        "9007199254740993.5": 2**53 + 1,
        "9223372036854775807.9": 2**63 - 1,
        "1e999": None,
    }
    template = r'{"x":"\" 1.0","sym\u0062ol":#,"price":2,"volume":#,"exchange":[1],"data_source": # }'
    rows = [
        (1, at("2025-03-24"), template.replace("#", literal).encode())
        for literal in volumes
    ]
    decoded = decode_messages(create_df(spark, MESSAGE_SCHEMA, rows))
    expected = [
        (literal, volume, "[1]", literal) for literal, volume in volumes.items()
    ]
    assert_same_rows(
        decoded.select("symbol", "volume", "exchange", "data_source"), expected
    )


@pytest.mark.parametrize("blanked", [False, True])
def test_keys_and_types_match_strict_json_parser(mangled_messages, blanked):
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    expected = [
        (row["message_id"], key, type_names.get(type(value), "number"))
        for row in collect_records(mangled_messages)
        if decode(row["payload"]) not in ("not_utf8", "not_json", "not_object")
        for key, value in json.loads(row["payload"]).items()
    ]
    messages = blank_canonical_values(mangled_messages) if blanked else mangled_messages
    actual = extract_message_fields(messages).selectExpr("message_id", "inline(fields)")
    assert_same_rows(actual, expected)


def test_published_messages_match_source_ticks(spark, data_dir):
    published = publish_ticks_as_json(spark, data_dir).toArrow()
    for row in collect_records(published):
        message = json.loads(row["message"])
        assert list(message) == TICK_COLUMNS and "\n" not in row["message"]
        assert message.pop("timestamp") == row["timestamp"].isoformat().replace(
            "+00:00", "Z"
        )
        assert message == {key: row[key] for key in message}

    def round_price(price):
        return float(Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_EVEN))

    ticks = collect_tuples(run_reference_sql(data_dir, "ticks").select(TICK_COLUMNS))
    expected = [(*tick[:2], round_price(tick[2]), *tick[3:]) for tick in ticks]
    assert_same_rows(published.select(TICK_COLUMNS), expected)


def test_whitelists_are_configurable(spark, tmp_path):
    lines = [
        "2026-06-01 09:30:00,TCS,3480.25,750,NSE,api",
        "2026-06-01,ACME,1,1,LSE,api",
    ]
    (tmp_path / "day 1+2%.csv").write_bytes("\r\n".join(lines).encode())

    def validate(whitelist):
        validated = validate_lines(read_lines(spark, str(tmp_path)), whitelist)
        return validated.select("file_name", "symbol", "data_source", "verdict")

    def build_expected(tcs_status, acme_status):
        return [
            ("day 1+2%.csv", "TCS", "api", tcs_status),
            ("day 1+2%.csv", "ACME", "api", acme_status),
        ]

    assert_same_rows(
        validate(Whitelist()), build_expected("accepted", "unknown_symbol")
    )
    assert_same_rows(
        validate(Whitelist(["TCS", "ACME"], ["LSE"])),
        build_expected("bad_exchange", "accepted"),
    )


def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path, setting):
    valid_line = "2026-06-01,TCS,1,1,NSE,api"
    bom = "\N{BYTE ORDER MARK}"
    files = {
        "a [1]%.csv": [bom + valid_line, *[valid_line] * 20, bom + valid_line],
        "b.csv": [bom + ",".join(TICK_COLUMNS), valid_line],
        "c {2}.csv": [valid_line, bom + valid_line],
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines), "utf-8")
    setting("spark.sql.files.maxPartitionBytes", "200")
    expected = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]
    assert_same_rows(read_numbered_lines(spark, str(input_dir)), expected)

    silver = new_scratch_table(spark, SILVER)
    config = StreamRun(str(tmp_path / "checkpoint"))
    ingest_vendor_files(str(input_dir), silver, Whitelist(), config).awaitTermination()
    assert silver.read().count() == 22
    assert load_vendor_files(str(input_dir), silver, Whitelist()).count() == 22


def test_hidden_data_file_raises_error(spark, tmp_path):
    (tmp_path / "deeper").mkdir()
    for name in ("a.csv", "_SUCCESS", ".upload"):
        (tmp_path / name).write_text("line")
    assert_same_rows(read_lines(spark, str(tmp_path)), [("a.csv", "line")])
    (tmp_path / "deeper" / "_b.csv").write_text("line")
    with pytest.raises(HiddenFileError, match="_b.csv"):
        read_lines(spark, str(tmp_path))


def test_kafka_message_ids_are_unique_across_partitions(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    time = at("2025-03-24")
    messages = from_kafka_records(
        create_df(spark, schema, [(0, 1, time, b"a"), (1, 1, time, b"b")])
    )
    assert_same_rows(messages, [(1, time, b"a"), (2**48 + 1, time, b"b")])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, setting):
    line_counts = {"long.csv": 500, "short.csv": 3}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        )
    setting("spark.sql.files.maxPartitionBytes", "200")
    setting("spark.sql.files.openCostInBytes", "1")
    expected = [
        (name, line_no, str(line_no))
        for name, count in line_counts.items()
        for line_no in range(1, count + 1)
    ]
    lines = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(lines, expected)
    assert_same_rows(lines.filter("line = '321'"), [("long.csv", 321, "321")])
