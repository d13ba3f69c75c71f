"""Backtracking byte-pair encoding (BPE), and decoding through an offset table.

A token sequence matches standard rank-ordered BPE if and only if every adjacent pair is
*compatible*: encoding their concatenated bytes yields the same two tokens. This lets a word be
encoded from left to right. An Aho-Corasick automaton finds the longest token at each position; if
it is incompatible with the previous token, or leads to a dead end, the next shorter one is tried.
Each position is marked as a dead end at most once, so encoding is linear in the word length.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.batches import decoded, list_array, slices, split_batches, text_bytes
from tickloom.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    Vocabulary,
    to_byte_level,
    token_bytes,
)

# Per-task size limit for the word cache and the token-pair cache; about 50 MB each.
_MAX_CACHE_ENTRIES = 340_000
_NO_TOKEN = -1


def encode_documents(
    docs: DataFrame, tokenizer_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full `text`, returning `doc_id` and `ids` (empty for null or empty text).

    Special tokens in the text map to their own ids; none are added. With `round_trip`, the ids are
    also decoded into a `decoded` column in the same pass.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        decoder = Decoder(vocabulary)
        for batch in split_batches(batches):
            packed_ids = [
                encoder.encode(decoded(text)) for text in batch["text"].to_pylist()
            ]
            flat_ids = np.frombuffer(b"".join(packed_ids), np.int32)
            ids = list_array(
                flat_ids, [len(buffer) // flat_ids.itemsize for buffer in packed_ids]
            )
            extra_columns = {"decoded": decoder.decode(ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, **extra_columns}
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts_df.mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", decoded string" * round_trip
    )


def decode_documents(encoded_docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. Null and unknown ids are skipped."""
    vocabulary = Vocabulary.load(encoded_docs.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            for row_slice in slices(4 * batch["ids"].value_lengths().to_numpy()):
                texts = decoder.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids_df = encoded_docs.selectExpr(
        "bigint(doc_id)", "coalesce(CAST(ids AS array<int>), array()) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


class _BoundedCache(dict):
    """A cache that computes missing values on demand and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class WordEncoder:
    """Backtracking BPE encoder for single words already mapped to the byte-level alphabet."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._size = max(vocab.values()) + 1
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._ranks, self._halves = [_NO_TOKEN] * self._size, [None] * self._size
        self._lengths, self._shorter = [0] * self._size, [_NO_TOKEN] * self._size
        self._compatible = _BoundedCache(
            lambda pair_key: self._stay_apart(*divmod(pair_key, self._size))
        )

        reachable = self._reachable(vocab, model["merges"])
        token_to_id = {self._marked(token): vocab[token] for token in reachable}
        self._automaton = ahocorasick.Automaton()
        for token, token_id in token_to_id.items():
            self._automaton.add_word(token, (token_id, len(token) - 1))
            self._lengths[token_id] = len(token)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (token_to_id[p] for p in prefixes if p in token_to_id), _NO_TOKEN
            )
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids that applying BPE merges in rank order would produce."""
        word = self._marked(word + self._suffix)
        # Matches are ordered by end position, so the longest match at each start is written last.
        longest_match = {
            end - offset: token_id
            for end, (token_id, offset) in self._automaton.iter(word)
        }
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self._compatible
        vocab_size = self._size
        token_ids, dead_ends, position = [], set(), 0
        token_id = longest_match.get(0, _NO_TOKEN)
        while position < len(word):
            if token_id == _NO_TOKEN:
                if not token_ids:
                    raise ValueError("the vocabulary lacks some of the 256 bytes")
                dead_ends.add(position)
                position -= lengths[token_ids[-1]]
                token_id = longest_prefix[token_ids.pop()]
            elif (end := position + lengths[token_id]) in dead_ends or (
                token_ids and not compatible[token_ids[-1] * vocab_size + token_id]
            ):
                token_id = longest_prefix[token_id]
            else:
                token_ids.append(token_id)
                position, token_id = end, longest_match.get(end, _NO_TOKEN)
        return token_ids

    def _marked(self, token: str) -> str:
        """Encode the end-of-word suffix in the last character, so that each byte is one symbol."""
        stem = token.removesuffix(self._suffix)
        return token if stem in (token, "") else stem[:-1] + chr(ord(stem[-1]) + 0x400)

    def _reachable(self, vocab: dict[str, int], merges: list) -> set[str]:
        """Populate the merge tables and return the tokens that BPE can actually produce."""
        reachable = {token for token in vocab if len(self._marked(token)) == 1}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocab[left], vocab[right])
            merged = left + right
            if left in reachable and right in reachable and self._stay_apart(*pair):
                reachable.add(merged)
                self._ranks[vocab[merged]], self._halves[vocab[merged]] = rank, pair
                self._merge_ranks[pair] = rank
        return reachable

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges, latest first, checking for an earlier merge across the token boundary.
        """
        ranks, rank_limit = self._ranks, float("inf")
        while self._merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._halves[left][1]
            elif ranks[right] != _NO_TOKEN:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class TextEncoder:
    """Splits text on special tokens, pre-tokenizes it as configured, and encodes each word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        encoder = WordEncoder(vocabulary.spec["model"])
        self._ids = _BoundedCache(
            lambda word: array("i", encoder.encode(to_byte_level(word))).tobytes()
        )
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._split_settled = _build_fast_pre_tokenizer(vocabulary.spec)

    def encode(self, text: str) -> bytes:
        """Return the text's token ids, packed as 32-bit integers."""
        packed_ids = []
        for index, segment in enumerate(self._specials.split(text)):
            if index % 2:
                packed_ids.append(
                    array("i", [self._vocabulary.special_ids[segment]]).tobytes()
                )
            else:
                packed_ids.extend(map(self._ids.__getitem__, self._words(segment)))
        return b"".join(packed_ids)

    def _words(self, text: str) -> list[str]:
        if self._split_settled and self._vocabulary.is_settled(text):
            return self._split_settled(text)
        tokenizer = self._vocabulary.library_tokenizer
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        words = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [token_bytes(word).decode() for word, _ in words]


def _build_fast_pre_tokenizer(spec: dict) -> Callable[[str], list[str]] | None:
    """Return a fast path for the spec's normaliser and pre-tokenizer, or None if unsupported."""
    match spec["normalizer"], spec["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return regex.compile(BYTE_LEVEL_PATTERN).findall
        case (
            {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {"use_regex": False, "add_prefix_space": False},
                ]
            },
        ) if (
            " " not in pattern
        ):
            find_words = regex.compile(pattern).findall
            return lambda text: find_words(unicodedata.normalize("NFC", text).lower())
    return None


class Decoder:
    """Decodes token ids using a single buffer of token bytes and an offset table indexed by id.

    If the tokenizer file specifies no decoder, its tokens are joined verbatim with spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        decoder_spec = vocabulary.spec["decoder"]
        if decoder_spec and decoder_spec["type"] != "ByteLevel":
            raise ValueError(
                f"decoders of the type {decoder_spec['type']} are not supported"
            )
        to_bytes, self._separator = (
            (token_bytes, b"") if decoder_spec else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocabulary.spec["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in vocabulary.special_ids.items()
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(tokens))]
        self._table = pa.Array.from_buffers(pa.binary(), len(tokens), buffers)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into a string."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        in_range = (flat_ids >= 0) & (flat_ids < len(self._table))
        row_indices = np.repeat(np.arange(len(ids)), ids.value_lengths())[in_range]
        tokens = list_array(
            self._table.take(flat_ids[in_range]),
            np.bincount(row_indices, minlength=len(ids)),
        )
        texts = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array(map(decoded, texts), pa.string())
