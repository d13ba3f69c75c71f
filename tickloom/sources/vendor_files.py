"""Read vendor CSV files as text and validate each line.

Spark's CSV reader is not used because it treats quotes as special characters, which vendors do
not, and because rejected lines must be preserved verbatim along with the rejection reason.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import compute_once, first_match, named
from tickloom.functions.prices import is_finite
from tickloom.functions.text import parse_decimal, parse_integer, strip
from tickloom.functions.times import parse_time
from tickloom.operators.lookup import LookupTable
from tickloom.operators.validation import TICK_RULES, Whitelist
from tickloom.sources.folder import Folder
from tickloom.sources.layers import TICK_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.sources.streams import create_file_stream_reader

# The carriage return in a CRLF line ending is stripped like any other whitespace.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_GLOB_CHARACTERS = r"[\\*?\[\]{}]"

# Maps each `verdict` value to its SQL condition, in order of precedence.
VALIDATION_RULES = {
    "header": "startswith(line, 'timestamp')",
    "too_few_fields": "data_source IS NULL",
    "bad_number": f"price IS NULL OR NOT {is_finite('price')} OR volume IS NULL",
    **TICK_RULES,
    "bad_timestamp": "timestamp IS NULL",
    "accepted": "true",
}

_POSITION_COLUMNS = {
    "path": "_metadata.file_path",
    "offset": "_metadata.file_block_start",
    "serial": "monotonically_increasing_id()",
}


class HiddenFileError(ValueError):
    """Raised when a folder contains files that Spark would silently skip."""


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively and return `file_name` and `line` for every line.

    Dot-prefixed files are uploads in progress and are skipped. Spark cannot read
    underscore-prefixed files either, so these raise `HiddenFileError`.
    """
    _require_readable_names(spark, folder)
    return read_files(spark, [folder])


def read_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Return `file_name` and `line` for every line in the files matching the glob patterns."""
    return _read_lines_with_position(spark, patterns).select("file_name", "line")


def stream_file_patterns(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one `pattern` per new file for use with `read_files`, without opening the files."""
    _require_readable_names(spark, folder)
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .options(**_READ_OPTIONS)
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    pattern_expr = rf"regexp_replace(path, r'{_GLOB_CHARACTERS}', r'\\$0') AS pattern"
    return reader.schema(schema).load(folder).selectExpr(pattern_expr)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like `read_lines`, adding a per-file `line_no`.

    Each task numbers the lines of a block as it reads them. Cumulative line counts then give each
    block's starting line, which avoids sorting a large file in one task. The lines are materialized
    first because a second read might split the files into different blocks.
    """
    block_keys = ["file_name", "path", "offset"]
    _require_readable_names(spark, folder)
    lines = materialize(_read_lines_with_position(spark, [folder]))
    last_line_no = "sum(lines) OVER (PARTITION BY file_name ORDER BY path, offset)"
    line_offsets = (
        lines.groupBy(*block_keys)
        .agg(*named(lines="count(*)", last_serial="max(serial)"))
        .selectExpr(*block_keys, f"{last_line_no} - last_serial AS shift")
    )
    lines_with_offsets = LookupTable(materialize(line_offsets), block_keys).join(lines)
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )


def _require_readable_names(spark: SparkSession, folder: str) -> None:
    hidden_files = Folder(spark, folder).files_named("_*")
    if hidden_files := [
        path for path in hidden_files if not path.endswith("/_SUCCESS")
    ]:
        raise HiddenFileError(
            f"rename these files, whose names start with _: {', '.join(hidden_files)}"
        )


def _read_lines_with_position(
    spark: SparkSession, patterns: Sequence[str]
) -> DataFrame:
    """Read lines with position columns, restoring any byte order mark (BOM) that Spark strips.

    Only the first block of each file with a BOM is shuffled, to find that file's first line.
    """

    def read_paths(paths: Sequence[str]) -> DataFrame:
        escaped_paths = [re.sub(_GLOB_CHARACTERS, r"\\\g<0>", path) for path in paths]
        return _add_file_name(reader.text(escaped_paths))

    reader = spark.read.options(**_READ_OPTIONS)
    lines = _add_file_name(reader.text(list(patterns)))
    files = [unquote(file) for file in lines.inputFiles()]
    if not (bom_files := _find_files_with_bom(spark, files)):
        return lines
    is_first_line = "serial = min(serial) OVER (PARTITION BY path)"
    restored_line = F.expr(f"IF({is_first_line}, '\N{BYTE ORDER MARK}' || line, line)")
    lines = read_paths(bom_files)
    lines = (
        lines.filter("offset = 0")
        .withColumn("line", restored_line)
        .union(lines.filter("offset > 0"))
    )
    non_bom_files = sorted(set(files).difference(bom_files))
    return lines.union(read_paths(non_bom_files)) if non_bom_files else lines


def _find_files_with_bom(spark: SparkSession, files: Sequence[str]) -> list[str]:
    if not files:
        return []
    storage = Folder(spark, files[0])
    with ThreadPoolExecutor(8) as pool:
        prefixes = pool.map(
            lambda file: storage.first_bytes(file, len(BOM_UTF8)), files
        )
        return [file for file, prefix in zip(files, prefixes) if prefix == BOM_UTF8]


def _add_file_name(text_df: DataFrame) -> DataFrame:
    """Select `file_name`, `line` and the position columns.

    A large file may arrive as part files in a folder named `file_name=<escaped name>`.
    """
    folder = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    partition_value = f"substr({folder}, length('file_name=') + 1)"
    escaped_name = f"""CASE
        WHEN NOT startswith({folder}, 'file_name=') THEN _metadata.file_name
        WHEN {folder} = 'file_name=__HIVE_DEFAULT_PARTITION__' THEN ''
        ELSE {_url_decode(partition_value)}
    END"""
    return text_df.select(
        *named(file_name=_url_decode(escaped_name), line="value", **_POSITION_COLUMNS)
    )


def _url_decode(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines back to text files in a new folder. Large files are split into parts."""
    rebalanced_df = lines.select("file_name", "line").hint("rebalance", "file_name")
    rebalanced_df.write.partitionBy("file_name").text(folder)


def validate_lines(lines: DataFrame, whitelist: Whitelist) -> DataFrame:
    """Add the six tick columns and a `verdict`: header, the first failed rule, or accepted."""
    verdict_expr = first_match(**VALIDATION_RULES)
    field_exprs = {
        f"{name}_text": strip(f"get(fields, {index})")
        for index, name in enumerate(TICK_COLUMNS)
    }
    parsed_df = (
        lines.selectExpr("*", f"split(line, ',', {len(TICK_COLUMNS) + 1}) AS fields")
        .select("*", *named(**field_exprs))
        .transform(
            compute_once,
            timestamp=parse_time("timestamp_text"),
            symbol="symbol_text",
            price=parse_decimal("price_text"),
            volume=parse_integer("volume_text"),
            exchange="exchange_text",
            data_source="data_source_text",
        )
    )
    return whitelist.mark(parsed_df).selectExpr(
        *lines.columns, *TICK_COLUMNS, f"{verdict_expr} AS verdict"
    )


def parse_valid_lines(lines: DataFrame, whitelist: Whitelist) -> DataFrame:
    """Return the lines that pass validation, replacing `line` with the six tick columns."""
    return (
        validate_lines(lines, whitelist)
        .filter("verdict = 'accepted'")
        .drop("line", "verdict")
    )
