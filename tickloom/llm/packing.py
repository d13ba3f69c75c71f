"""Pack tokenised documents into training sequences using online, bounded-space bin packing.

Each task keeps a fixed number of bins open and assigns each document to the best-fitting one. If
none has enough space and all are in use, the fullest is emitted. Bins still open when the tasks
finish are merged afterwards, and are the only data that is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.batches import decoded, split_batches, text_bytes
from tickloom.llm.vocabulary import BYTE_LEVEL_PATTERN, Vocabulary, token_bytes
from tickloom.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")
# Number of tasks whose leftovers are merged together. This also bounds the size of a merge task.
MERGED_TASKS = 8

_TASK_SHIFT = 32
# tiktoken's regex engine fails on runs of about a million spaces or more.
_FAST_TEXT_CHARS = 500_000
_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "is_leftover": pa.bool_(),
    }
)
_get_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingRules:
    """Configuration for sequence packing.

    A bin that would be emitted with more than `max_padding` free slots is first filled with the
    start of the document that did not fit. Set it to `capacity` to split documents only when they
    are longer than a sequence, or when that saves a sequence while merging leftovers.
    """

    end_id: int
    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1:
            raise ValueError("capacity and open_windows must be positive")


def pack_documents(
    docs: DataFrame, tokenizer: str | Path, rules: PackingRules
) -> DataFrame:
    """Pack documents into sequences: `sequence_id`, `n_tokens`, `padded_tokens`, `ids`, `pieces`.

    Each input row, including duplicates, is encoded as the token ids of its `text` followed by the
    end id. A null or empty text yields only the end id. `ids` holds unpadded little-endian uint32
    values. A sequence should be padded to capacity unless its length is a power of two. Each piece
    records its `doc_id`, its `start` among that document's `doc_tokens` ids, its `length`, and its
    `offset` in the sequence. Sequence ids are unique but not consecutive.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer)
    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    # Materialize, because a task recomputed on reordered rows would pack its bins differently.
    packed = materialize(
        texts.mapInArrow(partial(_pack_partition, vocabulary, rules), schema)
    )
    partition_id = shiftright("sequence_id", _TASK_SHIFT)
    leftovers = packed.where("is_leftover").groupBy(floor(partition_id / MERGED_TASKS))
    merged = leftovers.applyInArrow(
        lambda table: _merge_leftovers(table, rules.capacity), schema
    )
    length = f"length(ids) DIV {ID_TYPE.itemsize}"
    padded = f"IF(bit_count({length}) = 1, {length}, {rules.capacity}) AS padded_tokens"
    sequences = packed.where("NOT is_leftover").union(merged)
    return sequences.selectExpr(
        "sequence_id", f"{length} AS n_tokens", padded, "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of `ids`."""
    width = ID_TYPE.itemsize
    piece_ids = (
        f"substring(ids, int(offset * {width} + 1), int(length * {width})) AS ids"
    )
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    return pieces.selectExpr(*_PIECE_TYPE.names, "sequence_id", piece_ids)


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(
            start=self.start + len(head.ids), ids=self.ids[length:]
        )


@dataclass
class _Bin:
    sequence_id: int
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill(self, piece: _Piece) -> _Piece:
        """Add as much of the piece as fits, and return the remainder."""
        head, remainder = piece.cut(self.room)
        # Copy the slice so that an open bin does not keep an entire long document in memory.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


class _BinPacker:
    """Best-fit bin packer for one task. Open bins are kept sorted, fullest first."""

    def __init__(self, rules: PackingRules, sequence_ids: Iterator[int]):
        self._rules = rules
        self._sequence_ids = sequence_ids
        self.windows: list[_Bin] = []

    def place(self, piece: _Piece) -> Iterator[_Bin]:
        """Pack a document and yield any bins closed as a result."""
        rules, bins = self._rules, self.windows
        while length := len(piece.ids):
            if (
                best_fit := bisect_left(bins, length, key=_get_remaining_capacity)
            ) < len(bins):
                bin_ = bins.pop(best_fit)
            elif length >= rules.capacity or len(bins) < rules.open_windows:
                bin_ = _Bin(next(self._sequence_ids), rules.capacity)
            elif (bin_ := bins.pop(0)).room <= rules.max_padding:
                yield bin_
                continue
            piece = bin_.fill(piece)
            if bin_.room:
                insort(bins, bin_, key=_get_remaining_capacity)
            else:
                yield bin_


class _Tokenizer:
    """Encoder matching the `tokenizers` library, with a tiktoken fast path where they agree."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary, self._fast = vocabulary, None
        if _is_tiktoken_compatible(vocabulary.spec):
            token_ids = vocabulary.spec["model"]["vocab"]
            self._fast = tiktoken.Encoding(
                "packing",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks={
                    token_bytes(token): rank for token, rank in token_ids.items()
                },
                special_tokens=vocabulary.special_ids,
            )

    def encode(self, text: str) -> Sequence[int]:
        if (
            self._fast
            and len(text) <= _FAST_TEXT_CHARS
            and self._vocabulary.is_settled(text)
        ):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return self._vocabulary.library_tokenizer.encode(
            text, add_special_tokens=False
        ).ids


def _is_tiktoken_compatible(spec: dict) -> bool:
    """Check that the spec uses default pre-tokenisation and assigns token ids in merge order."""
    model = spec["model"]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    defaults = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    is_plain_bpe = not spec["normalizer"] and not model["end_of_word_suffix"]
    uses_defaults = defaults.items() <= spec["pre_tokenizer"].items()
    return (
        is_plain_bpe
        and uses_defaults
        and merged_ids == list(range(256, len(model["vocab"])))
    )


def _pack_partition(
    vocabulary: Vocabulary, rules: PackingRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    end_token = np.array([rules.end_id], ID_TYPE)
    packer = _BinPacker(rules, count(TaskContext.get().partitionId() << _TASK_SHIFT))
    for batch in split_batches(batches):
        tokenizer = tokenizer or _Tokenizer(vocabulary)
        closed_bins = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids = np.concatenate(
                [np.asarray(tokenizer.encode(decoded(text)), ID_TYPE), end_token]
            )
            closed_bins.extend(packer.place(_Piece(doc_id, len(ids), 0, ids)))
        yield _to_batch(closed_bins, is_leftover=False)
    yield _to_batch(packer.windows, is_leftover=True)


def _merge_leftovers(leftovers: pa.Table, capacity: int) -> pa.Table:
    """Compact leftovers into the fewest bins by repacking the emptiest bins into the fullest."""
    rows = leftovers.sort_by("sequence_id").to_pylist()
    bins = sorted(
        (_bin_from_row(row, capacity) for row in rows), key=_get_remaining_capacity
    )
    min_bins = len(bins) - sum(map(_get_remaining_capacity, bins)) // capacity
    bins, surplus_bins = bins[:min_bins], bins[min_bins:]
    pieces = [piece for bin_ in surplus_bins for piece in bin_.pieces]
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        while length := len(piece.ids):
            bin_ = bins.pop(
                min(
                    bisect_left(bins, length, key=_get_remaining_capacity), min_bins - 1
                )
            )
            piece = bin_.fill(piece)
            insort(bins, bin_, key=_get_remaining_capacity)
    return pa.Table.from_batches([_to_batch(bins, is_leftover=False)])


def _bin_from_row(row: dict, capacity: int) -> _Bin:
    bin_ = _Bin(row["sequence_id"], capacity)
    ids = np.frombuffer(row["ids"], ID_TYPE)
    for piece in row["pieces"]:
        piece_ids = ids[piece["offset"] :][: piece["length"]]
        bin_.fill(
            _Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], piece_ids)
        )
    return bin_


def _to_batch(bins: Sequence[_Bin], is_leftover: bool) -> pa.RecordBatch:
    rows = []
    for bin_ in bins:
        pieces, offset = [], 0
        for piece in bin_.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        ids = b"".join(piece.ids.tobytes() for piece in bin_.pieces)
        rows.append((bin_.sequence_id, ids, pieces, is_leftover))
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SEQUENCE_SCHEMA)))
