"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), counted and estimated in Spark.

Multiple models, identified by the `model` column, are trained at once. A caller-supplied function
encodes each text as non-zero 32-bit symbols, padded on both sides with the boundary symbol 0.

A model is stored as two arrays: sorted n-gram hashes and their weights. An n-gram's weight is its
log-probability gain over backing off, plus its own log backoff weight as a context. A text's
log-likelihood is then the sum of the weights of all its n-grams, regardless of how the arrays are
partitioned.
The most frequent n-grams, which cover nearly all of any text, can therefore be broadcast, and only
the rare ones need a join against the rest of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tickloom.functions.columns import named
from tickloom.llm.batches import list_array, map_texts, split_batches, text_bytes
from tickloom.llm.words import window_hashes
from tickloom.operators.lookup import LookupTable
from tickloom.sources.scratch import materialize

SymbolEncoder = Callable[[bytes], np.ndarray]

# Maximum number of n-grams to broadcast (16 MB). Affects the query plan, never the result.
BROADCAST_GRAMS = 1 << 20
# Number of distinct n-grams a task pre-aggregates before flushing them.
_MAX_BUFFERED_NGRAMS = 1 << 20

_LOOKUP_RESULT_TYPE = pa.struct(
    {"total": pa.float64(), "missing": pa.list_(pa.int64())}
)

# The five primes of XXH64.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def count_ngrams(rows: DataFrame, symbols_of: SymbolEncoder, order: int) -> DataFrame:
    """Count the n-grams of length `order` in `text`, returning `model`, `gram` and `count`.

    Model names are replaced by their `xxhash64` from here on, so null is a valid model name.
    """
    texts = rows.select(xxhash64("model").alias("model"), text_bytes().alias("text"))
    count_partition = partial(
        _count_partition_ngrams, symbols_of=symbols_of, order=order
    )
    partial_counts = texts.mapInArrow(
        count_partition, "model long, gram array<int>, count long"
    )
    return partial_counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def adjusted_counts(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding symbols).

    Every n-gram also gets a `frequency` column with its raw occurrence count.
    """
    counts = materialize(counts).withColumn("frequency", col("count"))
    prefix = "slice(gram, 1, size(gram) - 1)"
    suffixes = (
        f"transform({prefix}, (head, i) -> (head, slice(gram, i + 2, size(gram))))"
    )
    lower_order = counts.selectExpr(
        "model", "frequency", f"inline({suffixes}) AS (head, gram)"
    )
    aggregates = count_distinct("head"), F.sum("frequency")
    return materialize(
        counts.union(lower_order.groupBy("model", "gram").agg(*aggregates))
    )


def estimate(
    counts: DataFrame, order: int, unseen: float, base: DataFrame | None = None
) -> NgramModels:
    """Estimate models from adjusted counts.

    Unigrams back off to `base` (`model`, `gram`, `probability`), or to a uniform distribution if it
    is omitted. `unseen` is the base probability of any symbol that is not listed.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    ngrams = materialize(_apply_discounts(counts))
    contexts = ngrams.groupBy("model", col("context").alias("gram")).agg(
        *named(backoff="max(backoff)", frequency="sum(frequency)")
    )
    weights = [
        _to_keyed_weights(contexts, f"ln(backoff * IF(size(gram) = 0, {unseen}D, 1))")
    ]
    level = ngrams.where("length = 1").withColumn("lower", lit(unseen))
    if base is not None:
        weights.append(
            _to_keyed_weights(base, f"ln(probability / {unseen}D)", frequency="0L")
        )
        lower_order = base.selectExpr("model", "gram", "probability AS lower")
        level = level.drop("lower").join(lower_order, ["model", "gram"])
    for length in range(1, order + 1):
        weights.append(_to_keyed_weights(level, "log1p(own / (backoff * lower))"))
        lower_order = level.selectExpr(
            "model", "gram AS tail", "own + backoff * lower AS lower"
        )
        level = ngrams.where(f"length = {length + 1}").join(
            lower_order, ["model", "tail"]
        )
    aggregates = named(
        weight="sum(weight)", commonness="int(4 * log2(1 + max(frequency)))"
    )
    table = reduce(DataFrame.union, weights).groupBy("key").agg(*aggregates)
    return NgramModels(materialize(table.sortWithinPartitions("key")), order)


def _to_keyed_weights(
    ngrams: DataFrame, weight: str, frequency: str = "frequency"
) -> DataFrame:
    key = "xxhash64(model, reverse(gram))"
    return ngrams.select(*named(key=key, weight=weight, frequency=frequency))


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and its context's `backoff` weight."""
    counts = counts.withColumn("length", size("gram"))
    count_stats = counts.groupBy("model", "length").agg(
        *named(**{f"n{k}": f"count_if(count = {k})" for k in (1, 2, 3, 4)})
    )
    discounts = {}
    for k in (1, 2, 3):
        discount = (
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        # Fall back to k / 2 when sparse data leaves the estimate undefined or out of range.
        discounts[f"d{k}"] = (
            f"IF({discount} > 0 AND {discount} < {k}, {discount}, {k / 2}D)"
        )
    lookup = LookupTable(
        count_stats.select("model", "length", *named(**discounts)), ["model", "length"]
    )
    ngrams = lookup.join(counts).selectExpr(
        "*",
        "slice(gram, 1, length - 1) AS context",
        "slice(gram, 2, length) AS tail",
        "CASE count WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END AS discount",
    )
    # Window partitions are bounded: even a frequent context has at most one row per symbol.
    context_window = Window.partitionBy("model", "context")
    total = F.sum("count").over(context_window)
    return ngrams.select(
        *("model", "gram", "frequency", "length", "context", "tail"),
        ((col("count") - col("discount")) / total).alias("own"),
        (F.sum("discount").over(context_window) / total).alias("backoff"),
    )


@dataclass(frozen=True)
class NgramModels:
    """Files of `key` and `weight`, sorted by key. `commonness` is a log-scale frequency bucket."""

    table: DataFrame
    order: int

    def broadcast(self, min_commonness: int = 0) -> NgramLookup:
        """Broadcast n-grams at or above `min_commonness`. The caller must ensure they fit."""
        selected = self.table.where(col("commonness") >= min_commonness).drop(
            "commonness"
        )
        arrays = [
            column.to_numpy() for column in selected.toArrow().sort_by("key").columns
        ]
        return NgramLookup(
            self.table.sparkSession.sparkContext.broadcast(arrays), self.order
        )

    def score(self, rows: DataFrame, symbols_of: SymbolEncoder) -> DataFrame:
        """Replace `text` with its natural `log_likelihood` under `model` (0 for unknown models)."""
        min_commonness = self._broadcast_limit()
        lookup = self.broadcast(min_commonness)

        def score_batch(texts: list[bytes], models: list[int]) -> pa.Array:
            symbols = [symbols_of(text) for text in texts]
            return lookup.look_up(symbols, models, list_missing=min_commonness > 0)

        scored = rows.withColumn(
            "found", map_texts(score_batch, _LOOKUP_RESULT_TYPE, xxhash64("model"))
        )
        scored = materialize(
            scored.drop("text").withColumn("row", monotonically_increasing_id())
        )
        scored = scored.withColumn("log_likelihood", col("found.total"))
        if min_commonness:
            rare = self.table.where(col("commonness") < min_commonness)
            matched = scored.selectExpr("row", "explode(found.missing) AS key").join(
                rare, "key"
            )
            rare_totals = matched.groupBy("row").agg(*named(rest="sum(weight)"))
            total = expr("log_likelihood + coalesce(rest, 0)")
            scored = scored.join(rare_totals, "row", "left").withColumn(
                "log_likelihood", total
            )
        return scored.drop("row", "found", "rest")

    def _broadcast_limit(self) -> int:
        """Return the lowest `commonness` threshold at which the n-grams fit in a broadcast."""
        remaining = BROADCAST_GRAMS
        for commonness, count in sorted(
            self.table.groupBy("commonness").count().collect()
        )[::-1]:
            if (remaining := remaining - count) < 0:
                return commonness + 1
        return 0


@dataclass(frozen=True)
class NgramLookup:
    """Executor-side lookup of n-gram weights, using binary search over the broadcast hashes."""

    arrays: Broadcast
    order: int

    def look_up(
        self,
        texts: Sequence[np.ndarray],
        models: Sequence[int],
        list_missing: bool = False,
    ) -> pa.StructArray:
        """Return each encoded text's `total` n-gram weight and, optionally, its `missing` keys."""
        stored_keys, weights = self.arrays.value
        codes, starts, counts = _NgramCounts.of(texts, models, self.order)
        keys = np.stack(list(counts.keys_by_length()), axis=1)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        indices = np.searchsorted(stored_keys, unique_keys)
        is_stored = indices < np.searchsorted(stored_keys, unique_keys, "right")
        key_weights = np.zeros(len(unique_keys))
        key_weights[is_stored] = weights[indices[is_stored]]
        totals = np.add.reduceat(key_weights[inverse].sum(axis=1)[codes], starts)

        is_missing = ~is_stored[inverse] & list_missing
        positions = np.flatnonzero(is_missing.any(axis=1)[codes])
        rows, lengths = np.nonzero(is_missing[codes[positions]])
        missing_per_text = np.diff(
            np.searchsorted(positions[rows], starts), append=len(rows)
        )
        missing = list_array(keys[codes[positions[rows]], lengths], missing_per_text)
        return pa.StructArray.from_arrays([totals, missing], fields=_LOOKUP_RESULT_TYPE)


@dataclass(frozen=True)
class _NgramCounts:
    """Counts of distinct highest-order n-grams, as parallel arrays with one row per n-gram."""

    hashes: np.ndarray
    models: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: Sequence[np.ndarray], models: Sequence[int], order: int) -> tuple:
        """Count n-grams and return (row index per occurrence, start offset per text, counts)."""
        boundary = np.zeros(order - 1, np.uint32)
        symbols = np.concatenate(
            [boundary, *(part for text in texts for part in (text, boundary))]
        )
        sizes = np.array([len(text) + order - 1 for text in texts])
        models = np.repeat(np.array(models, np.int64), sizes)
        codes, hashes = pd.factorize(
            window_hashes(symbols, order) ^ models.view(np.uint64)
        )
        indices = _representative_indices(codes, len(hashes))
        ngrams = np.lib.stride_tricks.sliding_window_view(symbols, order)[indices]
        counts = _NgramCounts(hashes, models[indices], ngrams, np.bincount(codes))
        return codes, np.cumsum(sizes) - sizes, counts

    @staticmethod
    def merged(partial_counts: Sequence[_NgramCounts]) -> _NgramCounts:
        fields = zip(*(vars(part).values() for part in partial_counts))
        hashes, models, ngrams, counts = map(np.concatenate, fields)
        codes, hashes = pd.factorize(hashes)
        indices = _representative_indices(codes, len(hashes))
        return _NgramCounts(
            hashes,
            models[indices],
            ngrams[indices],
            np.bincount(codes, counts).astype(int),
        )

    def keys_by_length(self) -> Iterator[np.ndarray]:
        """Yield Spark's `xxhash64(model, reverse(suffix))` for suffixes of length 0, 1, ..."""
        mixed = _rotate_left(self.models.view(np.uint64) * _PRIMES[1], 31) * _PRIMES[0]
        keys = _avalanche(
            _rotate_left((_PRIMES[4] + 42 + 8) ^ mixed, 27) * _PRIMES[0] + _PRIMES[3]
        )
        yield keys.view(np.int64)
        for symbols in self.grams.T[::-1]:
            state = (keys + _PRIMES[4] + 4) ^ (symbols * _PRIMES[0])
            keys = _avalanche(_rotate_left(state, 23) * _PRIMES[1] + _PRIMES[2])
            yield keys.view(np.int64)

    def to_batch(self) -> pa.RecordBatch:
        num_rows, order = self.grams.shape
        ngrams = list_array(self.grams.ravel().view(np.int32), np.full(num_rows, order))
        return pa.record_batch(
            {"model": self.models, "gram": ngrams, "count": self.counts}
        )


def _representative_indices(codes: np.ndarray, num_distinct: int) -> np.ndarray:
    indices = np.empty(num_distinct, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _avalanche(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 33) * _PRIMES[1]
    values = (values ^ values >> 29) * _PRIMES[2]
    return values ^ values >> 32


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch], symbols_of: SymbolEncoder, order: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in split_batches(batches):
        texts = [symbols_of(text) for text in batch["text"].to_pylist()]
        pending.append(_NgramCounts.of(texts, batch["model"].to_numpy(), order)[-1])
        if sum(len(part.counts) for part in pending) > _MAX_BUFFERED_NGRAMS:
            pending = [_NgramCounts.merged(pending)]
            if len(pending[0].counts) > _MAX_BUFFERED_NGRAMS * 0.7:
                yield pending.pop().to_batch()
    if pending:
        yield _NgramCounts.merged(pending).to_batch()
