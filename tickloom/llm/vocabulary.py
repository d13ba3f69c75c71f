"""Byte-level BPE vocabularies in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Default byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# In a vocabulary, printable bytes map to their own Latin-1 character. The remaining bytes map, in
# order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = {
    byte: 0x100 + offset for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def to_byte_level(word: str) -> str:
    """Encode a word's UTF-8 bytes in the vocabulary's byte-level alphabet."""
    return word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def token_bytes(token: str) -> bytes:
    """Decode a vocabulary token to its raw bytes."""
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file of a few megabytes, read on the driver and broadcast."""

    source: Broadcast

    @staticmethod
    def load(spark: SparkSession, path: str | Path) -> Vocabulary:
        """Refuses files of other models than deterministic byte-level BPE."""
        source = Path(path).read_text("utf-8")
        spec = json.loads(source)
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        is_plain_bpe = spec["model"]["type"] == "BPE" and not any(
            map(spec["model"].get, unsupported_options)
        )
        if not is_plain_bpe or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return Vocabulary(spark.sparkContext.broadcast(source))

    @cached_property
    def spec(self) -> dict:
        """The parsed tokenizer JSON."""
        return json.loads(self.source.value)

    @cached_property
    def special_ids(self) -> dict[str, int]:
        """Ids of the added tokens, which are always encoded as a single token."""
        return {token["content"]: token["id"] for token in self.spec["added_tokens"]}

    @cached_property
    def library_tokenizer(self) -> Tokenizer:
        """The `tokenizers.Tokenizer` instance, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.source.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_settled(self, text: str) -> bool:
        """Check whether all Unicode versions and regex engines agree on the text's characters.

        Only then can a faster engine replace the library's normalisation and pre-tokenization.
        """
        return self._settled.fullmatch(text) is not None

    @cached_property
    def _settled(self) -> re.Pattern:
        runs = [
            list(run)
            for is_stable, run in groupby(range(0x10000), _has_stable_category)
            if is_stable
        ]
        ranges = "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in runs)
        return re.compile(f"[{ranges}\U0001f300-\U0001faff]*")


def _has_stable_category(code_point: int) -> bool:
    character = chr(code_point)
    # Only Python treats these separators as whitespace and lowercases sigma based on context.
    if character in "\x1c\x1d\x1e\x1f\N{GREEK CAPITAL LETTER SIGMA}":
        return False
    return (
        unicodedata.ucd_3_2_0.category(character)
        == unicodedata.category(character)
        != "Cn"
    )
