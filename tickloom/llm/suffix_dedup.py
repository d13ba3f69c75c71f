"""Substring deduplication using a sparse word-level suffix array.

A word is removed if it lies in a window of `min_words` words that has occurred before, either in a
document with a lower id or earlier in the same document. The first occurrence is kept.

1. Each window selects an *anchor*: the position of its minimiser, the `seed_words`-gram (seed) with
   the lowest hash. Identical windows select the same anchor, so only suffixes at anchors need to be
   indexed: about one in 18.
2. Suffixes whose seed occurs only once cannot match and are filtered out. The rest are joined back
   to their documents to extract the surrounding words.
3. These suffixes are sorted. Matches are extended to the right by comparing adjacent suffixes, and
   to the left by comparing the words before the anchors.
4. To handle skew, the suffixes of a hot seed are salted into several slices, and a second stage
   compares the first occurrences from each slice. No task holds more than a slice.

Words are compared by 32-bit hashes and whole windows by 64-bit hashes. Results are exact apart from
hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    rank,
    when,
    xxhash64,
)

from tickloom.llm.batches import map_texts, split_batches, text_bytes
from tickloom.llm.documents import DOCUMENT_KEY, with_document_key, with_text
from tickloom.llm.words import (
    HASH_MULTIPLIER,
    span_mask,
    group_start_indices,
    find_true_runs,
    window_hashes,
    word_hashes,
)
from tickloom.sources.scratch import materialize

# Approximate limit on the suffixes of one seed that are compared at once. Does not affect results.
SLICE_SUFFIXES = 2_000

_POSITION_SCHEMA = "id_key long, text_key long, position int"
_TRIMMED_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "removed_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def trim_duplicate_spans(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `removed_words` and the removed `spans` for each row.

    Spans are end-exclusive code point offsets into the original text. Null texts and whitespace are
    preserved, except for the whitespace following a removed span. Rows with the same id and text
    are treated as one document and get the same result. Null ids sort last.
    """
    trimmed = _trim_documents(
        docs.select("doc_id", "text"), _SuffixArray(min_words, seed_words)
    )
    return trimmed.select("row.doc_id", "text", "removed_words", "spans")


def deduplicate_substrings(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove duplicate spans, keeping all columns, and drop documents with every word removed."""
    trimmed = _trim_documents(docs, _SuffixArray(min_words, seed_words))
    filtered = trimmed.filter(r"removed_words = 0 OR text RLIKE r'[^\x20\x09-\x0D]'")
    rows = filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
    return with_text(rows, col("text"))


def _trim_documents(docs: DataFrame, index: _SuffixArray) -> DataFrame:
    rows = with_document_key(docs)
    joined = rows.join(
        _find_duplicate_spans(rows, index).hint("merge"), DOCUMENT_KEY, "left"
    )
    # Only send texts with duplicates to Python. The generator stops filters re-evaluating the UDF.
    udf_input = joined.withColumn(
        "text", when(col("spans").isNotNull(), col("row.text"))
    )
    trimmed = udf_input.select(
        "row", inline(array(map_texts(_trim_texts, _TRIMMED_TYPE, col("spans"))))
    )
    return trimmed.withColumn(
        "text", expr("IF(removed_words = 0, row.text, string(text))")
    )


def _find_duplicate_spans(rows: DataFrame, index: _SuffixArray) -> DataFrame:
    """Return the duplicate `spans` of each affected document as word offsets. Spans may overlap."""
    texts = rows.select(*DOCUMENT_KEY, text_bytes("row.text").alias("text"))
    anchors = _find_shared_anchors(texts, index)
    # This join and the final join both read whole rows, so Spark reuses a single shuffle.
    suffixes = rows.join(anchors.hint("merge"), DOCUMENT_KEY).mapInArrow(
        index.suffixes,
        f"{_POSITION_SCHEMA}, seed long, slices int, least_left int, most_left int, after binary, "
        "before binary",
    )
    salted_key = expr("xxhash64(seed, pmod(hash(id_key, text_key, position), slices))")
    matches = (
        suffixes.withColumn("slice", salted_key)
        .repartition("slice")
        .sortWithinPartitions("slice", "after")
        .mapInArrow(index.matches, f"{_POSITION_SCHEMA}, end int, undecided long")
    )
    # Each `undecided` window hash has at most one row per slice. Other rows pass through unchanged.
    dedup_window = Window.partitionBy(coalesce("undecided", xxhash64(*DOCUMENT_KEY)))
    ranked = matches.withColumn(
        "rank", rank().over(dedup_window.orderBy(*DOCUMENT_KEY, "position"))
    )
    spans = collect_set(array("position", "end")).alias("spans")
    return (
        ranked.filter("undecided IS NULL OR rank > 1").groupBy(*DOCUMENT_KEY).agg(spans)
    )


def _find_shared_anchors(texts: DataFrame, index: _SuffixArray) -> DataFrame:
    """Return each document's `anchors` with a non-unique seed, as (position, slice count) pairs."""
    anchors = materialize(
        texts.mapInArrow(index.anchors, f"{_POSITION_SCHEMA}, seed long")
    )
    counts = anchors.groupBy("seed").count().filter("count > 1")
    seeds = counts.selectExpr("seed", f"int(ceil(count / {SLICE_SUFFIXES})) AS slices")
    # Materialize both sides so that AQE can split the skewed partition of a hot seed.
    shared = anchors.join(materialize(seeds).hint("merge"), "seed").groupBy(
        *DOCUMENT_KEY
    )
    return materialize(
        shared.agg(collect_set(array("position", "slices")).alias("anchors"))
    )


@dataclass(frozen=True)
class _SuffixArray:
    """Suffix array operations that run on the executors."""

    min_words: int
    seed_words: int

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("seed_words must be between 1 and min_words")

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede the anchor in a window."""
        return self.min_words - self.seed_words

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the position and seed hash of every anchor."""
        for batch in split_batches(batches):
            symbols, text_offsets = _symbols(batch)
            seeds, _, window_anchors = self._minimisers(symbols, text_offsets)
            anchors = window_anchors[np.diff(window_anchors, prepend=-1) > 0]
            rows = np.searchsorted(text_offsets, anchors, "right") - 1
            yield _build_position_batch(
                batch,
                rows,
                anchors - text_offsets[rows],
                seed=seeds[anchors].view(np.int64),
            )

    def suffixes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the words in each listed anchor's windows, ordered outwards from the anchor."""
        for batch in split_batches(map(_with_text, batches)):
            symbols, text_offsets = _symbols(batch)
            seeds, window_starts, window_anchors = self._minimisers(
                symbols, text_offsets
            )
            rows = np.repeat(
                np.arange(batch.num_rows), batch["anchors"].value_lengths()
            )
            positions, slice_counts = (
                batch["anchors"].flatten().flatten().to_numpy().reshape(-1, 2).T
            )
            anchors = text_offsets[rows] + positions
            max_left = anchors - window_starts[np.searchsorted(window_anchors, anchors)]
            min_left = (
                anchors
                - window_starts[np.searchsorted(window_anchors, anchors, "right") - 1]
            )
            for chunk_start in range(0, len(anchors), 10_000):
                chunk = slice(chunk_start, chunk_start + 10_000)
                chunk_anchors = anchors[chunk]
                max_right = self.min_words - min_left[chunk]
                yield _build_position_batch(
                    batch,
                    rows[chunk],
                    positions[chunk],
                    seed=seeds[chunk_anchors].view(np.int64),
                    slices=slice_counts[chunk],
                    least_left=min_left[chunk].astype(np.int32),
                    most_left=max_left[chunk].astype(np.int32),
                    after=_extract_excerpts(
                        symbols, chunk_anchors, np.arange(self.min_words), max_right
                    ),
                    before=_extract_excerpts(
                        symbols,
                        chunk_anchors,
                        -np.arange(self.reach + 1),
                        max_left[chunk] + 1,
                    ),
                )

    def matches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans from sorted suffixes.

        For salted seeds, also yield each window's first occurrence in its slice, with the window
        hash in `undecided`, so that it can be deduplicated across slices.
        """
        for batch in _rebatch_by_slice(batches):
            positions = batch["position"].to_numpy()
            is_salted = batch["slices"].to_numpy() > 1
            after = _excerpts_to_matrix(batch["after"])
            before = _excerpts_to_matrix(batch["before"])
            # One flag per window, leftmost first. A padding column stops runs from crossing rows.
            duplicate_mask = np.zeros((batch.num_rows, self.reach + 2), bool)
            for left, rows, is_duplicate in self._extend(batch, after, before):
                duplicate_mask[rows[is_duplicate], self.reach - left] = True
                if len(rows := rows[~is_duplicate & is_salted[rows]]):
                    right = self.min_words - left
                    words = np.hstack([before[rows, left:0:-1], after[rows, :right]])
                    hashes = words @ np.cumprod(
                        np.full(self.min_words, HASH_MULTIPLIER)
                    )
                    yield self._spans(
                        batch, rows, positions[rows] - left, 1, hashes.view(np.int64)
                    )
            run_starts, run_ends = find_true_runs(duplicate_mask.ravel())
            rows, column = np.divmod(run_starts, self.reach + 2)
            starts = positions[rows] - self.reach + column
            yield self._spans(
                batch,
                rows,
                starts,
                run_ends - run_starts,
                pa.nulls(len(rows), pa.int64()),
            )

    def _extend(
        self, batch: pa.RecordBatch, after: np.ndarray, before: np.ndarray
    ) -> Iterator:
        """Yield each left offset, the rows with a window starting there, and a duplicate mask."""
        min_left, max_left, slice_ids = (
            batch[c].to_numpy() for c in ("least_left", "most_left", "slice")
        )
        matches_previous = (after[1:] == after[:-1]) & (
            slice_ids[1:] == slice_ids[:-1]
        )[:, None]
        lcp_lengths = np.concatenate(
            [[0], np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)]
        )
        ranks = _ranks(
            *(batch[column].to_numpy() for column in (*DOCUMENT_KEY, "position"))
        )
        left_hashes = np.zeros(batch.num_rows, np.uint64)
        for left in range(self.reach + 1):
            left_hashes = (left_hashes + before[:, left]) * HASH_MULTIPLIER
            block_ids = np.cumsum(lcp_lengths < self.min_words - left)
            rows = np.flatnonzero((min_left <= left) & (left <= max_left))
            rows = rows[np.lexsort((ranks[rows], left_hashes[rows], block_ids[rows]))]
            yield left, rows, ranks[rows] > ranks[
                rows[group_start_indices(block_ids[rows], left_hashes[rows])]
            ]

    def _spans(self, batch, rows, starts, window_counts, undecided) -> pa.RecordBatch:
        ends = (starts + window_counts - 1 + self.min_words).astype(np.int32)
        return _build_position_batch(batch, rows, starts, end=ends, undecided=undecided)

    def _minimisers(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return all seed hashes, and the start and anchor of each window within a single text."""
        seeds = window_hashes(symbols, self.seed_words)
        # Pack the position into the low 32 bits to break ties in favour of the leftmost seed.
        minima = seeds >> np.uint64(32) << np.uint64(32) | np.arange(
            len(seeds), dtype=np.uint64
        )
        width = 1
        while (step := min(width, self.reach + 1 - width)) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        start_limits = np.maximum(
            text_offsets[1:] - self.min_words + 1, text_offsets[:-1]
        )
        window_starts = np.flatnonzero(
            span_mask(text_offsets[:-1], start_limits, len(symbols))
        )
        return (
            seeds,
            window_starts,
            minima[window_starts].astype(np.uint32).astype(np.int64),
        )


def _with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("text", batch["row"].field("text").cast(pa.binary()))


def _symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated non-zero word hashes of all texts, and the offsets of the texts."""
    hashes = [word_hashes(text.split()) for text in batch["text"].to_pylist()]
    symbols = np.maximum(np.concatenate(hashes) >> np.uint64(32), np.uint64(1))
    return symbols, np.cumsum([0, *map(len, hashes)])


def _build_position_batch(
    batch: pa.RecordBatch, rows: np.ndarray, positions: np.ndarray, **columns
):
    keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
    return pa.record_batch({**keys, "position": positions.astype(np.int32), **columns})


def _extract_excerpts(
    symbols: np.ndarray, anchors: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
):
    """Pack the symbols at `offsets` from each anchor as fixed-width binary, zero past `lengths`."""
    matrix = symbols.take(anchors[:, None] + offsets, mode="clip").astype(np.uint32)
    matrix[np.arange(len(offsets)) >= lengths[:, None]] = 0
    buffers = [None, pa.py_buffer(matrix)]
    return pa.Array.from_buffers(
        pa.binary(4 * len(offsets)), len(anchors), buffers
    ).cast(pa.binary())


def _excerpts_to_matrix(excerpts: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(excerpts.to_pylist()), np.uint32).reshape(
        len(excerpts), -1
    )


def _ranks(*keys: np.ndarray) -> np.ndarray:
    order = np.lexsort(keys[::-1])
    ranks = np.empty_like(order)
    ranks[order] = group_start_indices(*(key[order] for key in keys))
    return ranks


def _rebatch_by_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no slice crosses a batch boundary."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        slice_ids = batch["slice"].to_numpy()
        last_slice_start = int(np.searchsorted(slice_ids, slice_ids[-1]))
        if last_slice_start:
            yield batch[:last_slice_start]
        pending = [batch[last_slice_start:]]
    yield from pending


def _trim_texts(texts: list[bytes], spans: list[list[list[int]] | None]) -> list[tuple]:
    return [
        _remove_spans(text, text_spans) if text_spans else (None, 0, [])
        for text, text_spans in zip(texts, spans)
    ]


def _remove_spans(
    text: bytes, spans: list[list[int]]
) -> tuple[bytes, int, list[tuple[int, int]]]:
    data = np.frombuffer(text, np.uint8)
    word_starts, word_ends = find_true_runs((data != 32) & ((data < 9) | (data > 13)))
    is_removed = span_mask(*np.array(spans).T, len(word_starts))
    run_starts, run_ends = find_true_runs(is_removed)
    starts, ends = word_starts[run_starts], word_ends[run_ends - 1]
    next_word_starts = np.append(word_starts, len(data))[run_ends]
    trimmed = b"".join(
        text[start:end]
        for start, end in zip([0, *next_word_starts], [*starts, len(data)])
    )
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    starts, ends = (
        (offsets - np.searchsorted(continuations, offsets)).tolist()
        for offsets in (starts, ends)
    )
    return trimmed, int(is_removed.sum()), list(zip(starts, ends))
