"""Decode JSON broker payloads into ticks and encode ticks as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.columns import compute_once, first_match, named
from tickloom.functions.prices import is_finite
from tickloom.functions.text import is_decimal, parse_decimal, parse_integer
from tickloom.functions.times import format_time, parse_time
from tickloom.sources.layers import TICK_COLUMNS

_PAYLOAD_TEXT = "string(payload)"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
_SENTINEL = "string(xxhash64(payload))"
_RAW_TICK_TYPE = (
    "struct<" + ", ".join(f"{key}: string" for key in [*TICK_COLUMNS, "seal"]) + ">"
)

# Nearly all payloads are in canonical form: the six tick keys in order, with unquoted numbers and
# ASCII strings without escapes, optionally followed by extra keys with the same kinds of values.
_STRING = r'"[ !#-\[\]-~]*+"'
_INTEGER = r"(?:0|[1-9]\d{0,17}+)"
_NUMBER = rf"{_INTEGER}(?:\.\d{{1,20}}+)?+"
_CANONICAL_PREFIX = (
    rf'\A\{{"timestamp": ?{_STRING}, ?"symbol": ?{_STRING}, ?"price": ?{_NUMBER}'
    rf', ?"volume": ?{_INTEGER}, ?"exchange": ?{_STRING}, ?"data_source": ?{_STRING}'
)
_OTHER_KEY = f"""(?!"(?:{"|".join(TICK_COLUMNS)})"){_STRING}"""
_CANONICAL_PATTERN = (
    rf"{_CANONICAL_PREFIX}(?:, ?{_OTHER_KEY}: ?(?:{_STRING}|{_NUMBER}))*+\}}\z"
)
_UNQUOTED_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_BLANK_PREFIX = (
    '{"timestamp":"","symbol":"","price":0,"volume":0,"exchange":"","data_source":""'
)


def _with_canonical_fields(messages: DataFrame) -> DataFrame:
    """Add `usual`: the six tick fields as strings for canonical payloads, otherwise null.

    This is the fast path. A canonical payload is valid JSON in which every quote delimits a
    string, so splitting on quotes matches the JSON parser's output and is several times faster.
    """
    field_exprs = (
        "pieces[3] AS timestamp, pieces[7] AS symbol, btrim(pieces[10], ':, ') AS price,"
        " btrim(pieces[12], ':, ') AS volume, pieces[15] AS exchange, pieces[19] AS data_source"
    )
    return messages.selectExpr(
        "*",
        f"""IF({_PAYLOAD_TEXT} RLIKE r'{_CANONICAL_PATTERN}', split({_PAYLOAD_TEXT}, '"', 21), NULL) AS pieces""",
    ).selectExpr(
        *messages.columns,
        f"IF(pieces IS NULL, NULL, struct({field_exprs}, '' AS seal)) AS usual",
    )


def _parse_with_sentinels(item_type: str, json_expr: str = _PAYLOAD_TEXT) -> str:
    """Build SQL that parses `{"items": [<sentinel>, <payload>, <sentinel>]}`.

    `from_json` ignores anything after the first JSON value. With this wrapper, the sentinels are
    the first and last of three items only if the payload is exactly one value. A payload that
    closes the array and opens another loses a sentinel, and cannot forge one because each
    sentinel contains the payload's own hash.
    """
    sentinel = f"""'{{"seal":"', {_SENTINEL}, '"}}'"""
    wrapped = f"""concat('{{"items":[', {sentinel}, ',', {json_expr}, ',', {sentinel}, ']}}')"""
    parsed = f"from_json({wrapped}, 'items array<{item_type}>, corrupt string', {_STRICT_JSON_OPTIONS})"
    return f"CASE WHEN is_valid_utf8({_PAYLOAD_TEXT}) THEN {parsed} END"


def _is_single_json_value(parsed: str, seal_of: str = "{}['seal']") -> str:
    """Build SQL that checks both sentinels and `corrupt`, the only sign of recovered errors."""
    sentinel_checks = (
        f"{seal_of.format(f'get({parsed}.items, {index})')} = {_SENTINEL}"
        for index in (0, 2)
    )
    return f"{parsed}.corrupt IS NULL AND array_size({parsed}.items) = 3 AND {' AND '.join(sentinel_checks)}"


def _is_single_json_object(parsed: str) -> str:
    return f"{_is_single_json_value(parsed)} AND get({parsed}.items, 1) IS NOT NULL"


def _is_key_missing(key: str) -> str:
    """Build SQL that checks if a key is absent rather than null, reparsing only for null fields."""
    return f"(fields.{key} IS NULL AND NOT array_contains(json_object_keys({_PAYLOAD_TEXT}), '{key}'))"


def _restore_number_literals(messages: DataFrame) -> DataFrame:
    """Restore numeric literals in `fields` that the parser normalized, such as 1.50 and 1e2.

    Only payloads that may be affected are reparsed, with all of their numbers quoted.
    """
    keys = ["symbol", "volume", "exchange", "data_source"]
    joined_values = (
        f"concat_ws(' ', '', {', '.join(f'fields.{key}' for key in keys)}, '')"
    )
    needs_reparse = rf"usual IS NULL AND {joined_values} RLIKE r'\d\.\d|Infinity| 0 '"
    quoted_payload = (
        f"""regexp_replace({_PAYLOAD_TEXT}, r'{_UNQUOTED_NUMBER_PATTERN}', '$1"$2"')"""
    )
    raw_fields = (
        f"IF({needs_reparse}, from_json({quoted_payload}, '{_RAW_TICK_TYPE}'), NULL)"
    )
    restored = {
        key: f"IF({is_decimal(f'written.{key}')}, written.{key}, fields.{key})"
        for key in keys
    }
    fields = ", ".join(
        f"{restored.get(key, f'fields.{key}')} AS {key}" for key in TICK_COLUMNS
    )
    return messages.selectExpr("*", f"{raw_fields} AS written").withColumn(
        "fields", expr(f"IF(written IS NULL, fields, struct({fields}, '' AS seal))")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the six tick columns to each message, plus a rejection `reason` if it is invalid.

    A payload must be a single JSON object with a symbol key and a finite price. Numbers may be
    quoted, a missing volume defaults to 0 and an unquoted fractional volume is truncated. Ranges
    are not checked and unparseable timestamps become null, since bronze retains raw feed data.
    """
    volume_json = f"to_json(from_json({_PAYLOAD_TEXT}, 'volume variant', {_STRICT_JSON_OPTIONS}).volume)"
    fallback_volume = f"""CASE
        WHEN fields IS NULL THEN NULL
        WHEN {_is_key_missing("volume")} THEN 0
        WHEN {is_decimal(volume_json)} THEN
            try_cast(try_cast(fields.volume AS decimal(38, 18)) AS bigint)
    END"""
    is_single_value = _is_single_json_value(
        "as_text", seal_of="get_json_object({}, '$.seal')"
    )
    is_json = f"exists(array({_parse_with_sentinels('string')}), as_text -> {is_single_value})"
    format_error = f"""CASE
        WHEN fields IS NOT NULL THEN
            {first_match(missing_symbol=_is_key_missing("symbol"), missing_price=_is_key_missing("price"))}
        WHEN NOT is_valid_utf8({_PAYLOAD_TEXT}) THEN 'not_utf8'
        WHEN {is_json} THEN 'not_object'
        ELSE 'not_json'
    END"""
    value_error = first_match(
        bad_price=f"price IS NULL OR NOT {is_finite('price')}",
        bad_volume="volume IS NULL",
    )
    parsed_fields = f"IF({_is_single_json_object('parsed')}, parsed.items[1], NULL)"
    return (
        _with_canonical_fields(messages)
        .selectExpr(
            "*",
            f"IF(usual IS NULL, {_parse_with_sentinels(_RAW_TICK_TYPE)}, NULL) AS parsed",
        )
        .selectExpr("*", f"coalesce(usual, {parsed_fields}) AS fields")
        .transform(_restore_number_literals)
        .transform(
            compute_once,
            timestamp=parse_time("fields.timestamp"),
            symbol="fields.symbol",
            price=parse_decimal("fields.price"),
            volume=f"coalesce({parse_integer('fields.volume')}, {fallback_volume})",
            exchange="fields.exchange",
            data_source="fields.data_source",
            form_fault=format_error,
        )
        .selectExpr(
            *messages.columns,
            *TICK_COLUMNS,
            f"coalesce(form_fault, {value_error}) AS reason",
        )
    )


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Return valid decoded messages without their payload. Redeliveries are not deduplicated."""
    return decode_messages(messages).filter("reason IS NULL").drop("payload", "reason")


def blank_canonical_values(messages: DataFrame) -> DataFrame:
    """Blank the six tick values in payloads with a canonical prefix, making many identical.

    Keys, value types and any errors in the payload are preserved.
    """
    blanked = f"binary(regexp_replace({_PAYLOAD_TEXT}, r'{_CANONICAL_PREFIX}', '{_BLANK_PREFIX}'))"
    return messages.selectExpr(
        "* EXCEPT (payload)",
        f"IF(is_valid_utf8({_PAYLOAD_TEXT}), {blanked}, payload) AS payload",
    )


def extract_message_fields(messages: DataFrame) -> DataFrame:
    """Filter to payloads that are JSON objects and list their top-level keys in `fields`.

    Each entry has the key as `field` and its `json_type`. Duplicate keys use the last value.
    """
    # Prefix every string with "s" so that each value's first character identifies its type.
    tagged_payload = (
        rf"""regexp_replace({_PAYLOAD_TEXT}, r'"((?:[^"\\]++|\\.)*+"?)', '"s$1')"""
    )
    json_type = """CASE coalesce(left(entry.value, 1), 'n')
        WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
    END"""
    deduplicated_entries = """IF(
        size(array_distinct(entries.key)) = size(entries),
        entries,
        filter(entries, (entry, at) ->
            NOT array_contains(slice(entries.key, at + 2, size(entries)), entry.key)))"""
    field_struct = f"struct(substr(entry.key, 2) AS field, {json_type} AS json_type)"
    fields = f"transform({deduplicated_entries}, entry -> {field_struct})"
    return (
        compute_once(
            messages,
            parsed=_parse_with_sentinels("map<string, string>", tagged_payload),
        )
        .filter(_is_single_json_object("parsed"))
        .selectExpr("*", "map_entries(parsed.items[1]) AS entries")
        .transform(compute_once, fields=fields)
        .drop("parsed", "entries")
    )


def encode_messages(ticks: DataFrame) -> DataFrame:
    """Round each tick's price to two decimals (whole paise) and add a single-line JSON `message`.

    Half-even rounding is applied to the exact binary value, so 2.675 rounds to 2.67.
    """
    rounded_price = "IF(rint(price * 100) / 100 = price, price, double(format_number(price, '0.00')))"
    fields = ", ".join([f"{format_time('timestamp')} AS timestamp", *TICK_COLUMNS[1:]])
    message = f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"
    return ticks.withColumn("price", expr(rounded_price)).select(
        "*", *named(message=message)
    )
