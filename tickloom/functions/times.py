"""UTC date arithmetic and ISO 8601 parsing and formatting, independent of the session time zone."""

from __future__ import annotations

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = rf"{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"

# Fast path for the common case, with seconds and no offset. The cast validates the field ranges.
_FULL_UTC_TIME_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d++)?+Z?+\z"


def time_bucket_index(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def period_start(timestamp: str, bucket_seconds: int) -> str:
    """Truncate the timestamp to the start of its epoch-aligned time bucket."""
    return f"timestamp_seconds({time_bucket_index(timestamp, bucket_seconds)} * {bucket_seconds})"


def utc_date(timestamp: str = "timestamp") -> str:
    """Return the UTC calendar date of the timestamp."""
    return f"date_from_unix_date(int({time_bucket_index(timestamp, SECONDS_PER_DAY)}))"


def micros_between(start: str, end: str) -> str:
    """Return the signed difference `end - start` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def parse_time(text: str) -> str:
    """Parse `YYYY-MM-DD[THH:MM[:SS[.fraction]][Z|+HH:MM|-HH:MM]]`, yielding null if invalid.

    A space may replace the T, timestamps without a zone are UTC, and fractions are truncated to
    microseconds. The regex is needed because Spark's cast also accepts looser formats, such as a
    bare year or time of day.
    """
    has_offset = f"length({text}) > 16 AND substr({text}, -6, 1) IN ('+', '-')"
    offset_micros = (
        f"IF(substr({text}, -6, 1) = '-', -1, 1) * {MICROS_PER_SECOND}L"
        f" * (int(substr({text}, -5, 2)) * {SECONDS_PER_HOUR} + int(substr({text}, -2)) * {SECONDS_PER_MINUTE})"
    )
    return f"""CASE
        WHEN {text} RLIKE r'{_FULL_UTC_TIME_PATTERN}' THEN
            try_cast(IF(endswith({text}, 'Z'), {text}, {text} || 'Z') AS timestamp)
        WHEN NOT {text} RLIKE r'{_ISO_TIME_PATTERN}' THEN NULL
        WHEN endswith({text}, 'Z') THEN {_parse_as_utc(text, zone_length=1)}
        WHEN {has_offset} THEN
            timestamp_micros(unix_micros({_parse_as_utc(text, zone_length=6)}) - {offset_micros})
        ELSE {_parse_as_utc(text, zone_length=0)}
    END"""


def _parse_as_utc(text: str, zone_length: int) -> str:
    length = f"length({text}) - {zone_length}"
    padding = f"substr('0000-00-00T00:00:00', {length} + 1)"
    return f"try_cast(concat(substr({text}, 1, {length}), {padding}, 'Z') AS timestamp)"


def format_time(timestamp: str) -> str:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS.ffffffZ`, omitting the fraction if it is zero."""
    micros = f"unix_micros({timestamp})"
    utc_string = f"string(timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ'1970-01-01 00:00:00'))"
    width = f"IF({micros} % {MICROS_PER_SECOND} = 0, 19, 26)"
    return f"concat(replace(rpad({utc_string}, {width}, '0'), ' ', 'T'), 'Z')"
