"""Range bars, which close once their high-low range reaches a threshold.

A bar's start depends on all previous bars, so each day's ticks are scanned in order. A day that is
too large for one task is split into slices, whose entry states are resolved in two passes:

1. A bar carried into a segment (the part of a slice within one batch) can only close on one of the
   segment's early new highs or lows. Precompute the exit state for each of these few candidates.
2. Scan the day's candidates, rather than its ticks, to find the actual entry state of each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat
from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.functions.columns import named
from tickloom.functions.prices import OHLCV_MERGE_AGGS
from tickloom.operators.ordered import in_order
from tickloom.operators.series import Columns, GroupedBatch, scan_groups
from tickloom.operators.validation import filter_usable_ticks

_DAY_KEYS = ["symbol", "date"]
_SLICE_KEYS = [*_DAY_KEYS, "slice"]
_SORT_COLUMNS = ["timestamp", "price", "volume"]

# The number of completed bars, and the low and high of the currently open bar.
BarState = tuple[int, float, float]
_INITIAL_STATE = {"bars_ended": 0, "open_low": inf, "open_high": 0.0}

_SLICE_SCHEMA = "symbol string, date date, slice int"
_STATE_SCHEMA = f"{_SLICE_SCHEMA}, bars_ended bigint, open_low double, open_high double"
_EXIT_STATE_SCHEMA = (
    f"{_STATE_SCHEMA}, stretch bigint, step bigint, low double, high double"
)
_PARTIAL_BAR_SCHEMA = (
    f"{_SLICE_SCHEMA}, bar_no bigint, start_time timestamp, end_time timestamp, "
    "tick_count bigint, open_price double, high_price double, low_price double, "
    "close_price double, volume_upper bigint, volume_lower bigint"
)


def build_range_bars(silver: DataFrame, ratio: float = 1.005) -> DataFrame:
    """Build range bars per date and symbol, closing each once high reaches `ratio` times low."""
    ordered = in_order(
        filter_usable_ticks(silver).selectExpr(*_DAY_KEYS, *_SORT_COLUMNS),
        _DAY_KEYS,
        _SORT_COLUMNS,
    )
    ticks = ordered.rows
    scan = partial(scan_groups, tasks=ordered.tasks)
    if ordered.has_cuts:
        skewed_ticks = ticks.filter("slice > 0")
        exit_states = scan(
            skewed_ticks,
            _SLICE_KEYS,
            _SORT_COLUMNS,
            partial(_compute_exit_states, ratio),
            _EXIT_STATE_SCHEMA,
        )
        resolve = partial(_resolve_entry_states, ratio)
        entry_states = scan_groups(
            exit_states, _DAY_KEYS, ["slice", "stretch", "step"], resolve, _STATE_SCHEMA
        )
        # Safe to broadcast: one row per slice of a skewed day, and the number of slices is capped.
        ticks = ticks.join(broadcast(entry_states), _SLICE_KEYS, "left")
    partial_bars = scan(
        ticks,
        _SLICE_KEYS,
        _SORT_COLUMNS,
        partial(_build_partial_bars, ratio),
        _PARTIAL_BAR_SCHEMA,
    )
    partial_bars = partial_bars.selectExpr(
        "*", f"volume_upper * {2**32} + volume_lower AS total_volume"
    )

    is_complete = f"high_price >= {ratio}D * low_price AS complete"
    bars = partial_bars.groupBy(*_DAY_KEYS, "bar_no").agg(*named(**OHLCV_MERGE_AGGS))
    return bars.selectExpr("date", "symbol", "bar_no", *OHLCV_MERGE_AGGS, is_complete)


class _BarBoundaryIndex:
    """Index over a batch's prices that maps each possible bar start row to its end row.

    End rows are computed with vectorized operations, so Python iterates per bar, not per tick.
    """

    def __init__(self, batch: GroupedBatch, ratio: float):
        self.values = batch.values("price")
        self._ratio = ratio
        size = len(self.values)
        # Sparse tables of the min and max over 1, 2, 4, ... rows. A final sentinel closes any bar.
        lows = [np.append(self.values, 0)]
        highs = [np.append(self.values, inf)]
        while (span := 1 << len(lows) - 1) < batch.lengths.max():
            next_rows = np.minimum(np.arange(size + 1) + span, size)
            lows.append(np.minimum(lows[-1], lows[-1][next_rows]))
            highs.append(np.maximum(highs[-1], highs[-1][next_rows]))
        ends = np.arange(size)
        low = np.full(size, inf)
        high = np.zeros(size)
        for level in reversed(range(len(lows))):
            new_low = np.minimum(low, lows[level][ends])
            new_high = np.maximum(high, highs[level][ends])
            with np.errstate(over="ignore"):
                is_open = new_high < ratio * new_low
            low = np.where(is_open, new_low, low)
            high = np.where(is_open, new_high, high)
            ends += is_open << level
        self._ends = ends.tolist()

    def extremes(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the running low and high of a new bar at `start`, up to its close or `stop`."""
        prices = self.values[start : min(self._ends[start] + 1, stop)]
        return np.minimum.accumulate(prices), np.maximum.accumulate(prices)

    def bar_starts(self, start: int, stop: int) -> Iterator[int]:
        """Yield bar start rows from `start`, including `stop` if a bar closes just before it."""
        while start <= stop:
            yield start
            start = self._ends[start] + 1 if start < stop else stop + 1

    def after_open_bar(self, start: int, stop: int, low: float, high: float) -> int:
        """Return the row after the carried-over bar closes, or `stop + 1` if it stays open."""
        if low == inf:
            return self._ends[start] + 1
        lows, highs = self.extremes(start, stop)
        is_closed = np.maximum(highs, high) >= self._ratio * np.minimum(lows, low)
        return start + int(is_closed.argmax()) + 1 if is_closed[-1] else stop + 1

    def widened(
        self, start: int, stop: int, low: float = inf, high: float = 0.0
    ) -> tuple:
        """Return `(low, high)` extended to cover the prices in rows `[start, stop)`."""
        prices = self.values[start:stop]
        return float(prices.min(initial=low)), float(prices.max(initial=high))

    def outcome(self, start: int, stop: int, cache: dict[int, BarState]) -> BarState:
        """Return the bar state at `stop`, given a new bar at `start`.

        Different starts quickly converge on the same bars, so results are memoized in `cache`.
        """
        path = []
        for bar_start in self.bar_starts(start, stop):
            if bar_start in cache:
                break
            path.append(bar_start)
        else:
            cache[path.pop()] = (0, *self.widened(bar_start, stop))
        num_closed, low, high = cache[bar_start]
        for num_bars, prev_start in enumerate(reversed(path), start=1):
            cache[prev_start] = (num_closed + num_bars, low, high)
        return cache[start]


def _slice_keys(batch: GroupedBatch, rows: np.ndarray) -> Columns:
    return {key: batch.array(key).take(rows) for key in _SLICE_KEYS}


def _compute_exit_states(
    ratio: float, batches: Iterator[GroupedBatch]
) -> Iterator[Columns]:
    """Compute the segment's exit state for each tick that could close a carried-over bar."""
    segment_ids = count()
    for batch in batches:
        index = _BarBoundaryIndex(batch, ratio)
        exit_states = []
        for (start, stop), segment_id in zip(batch.spans(), segment_ids):
            (lows, highs), cache = index.extremes(start, stop), {}
            is_new_extreme = (np.diff(lows, prepend=inf) != 0) | (
                np.diff(highs, prepend=0) != 0
            )
            for offset in np.flatnonzero(is_new_extreme).tolist():
                state = index.outcome(start + offset + 1, stop, cache)
                exit_states.append(
                    (segment_id, start + offset, lows[offset], highs[offset], *state)
                )
        column_names = ["stretch", "step", "low", "high", *_INITIAL_STATE]
        columns = dict(zip(column_names, map(np.array, zip(*exit_states))))
        yield {**_slice_keys(batch, columns["step"]), **columns}


def _resolve_entry_states(
    ratio: float, batches: Iterator[GroupedBatch]
) -> Iterator[Columns]:
    """Resolve the bar state at the start of each slice from the day's candidate exit states."""
    day_key = slice_id = segment_id = None
    for batch in batches:
        entry_states = []
        for candidate in batch.table.to_pylist():
            if (candidate["symbol"], candidate["date"]) != day_key:
                day_key = (candidate["symbol"], candidate["date"])
                slice_id = None
                num_closed, low, high = _INITIAL_STATE.values()
            if candidate["slice"] != slice_id:
                slice_id, segment_id = candidate["slice"], None
                entry_states.append((*day_key, slice_id, num_closed, low, high))
            if candidate["stretch"] != segment_id:
                segment_id = candidate["stretch"]
                is_closed = False
            if not is_closed:
                low = min(low, candidate["low"])
                high = max(high, candidate["high"])
                if is_closed := high >= ratio * low:
                    num_closed += 1 + candidate["bars_ended"]
                    low = candidate["open_low"]
                    high = candidate["open_high"]
        if entry_states:
            yield dict(
                zip([*_SLICE_KEYS, *_INITIAL_STATE], map(list, zip(*entry_states)))
            )


def _read_entry_states(batch: GroupedBatch) -> Iterator[BarState]:
    if "bars_ended" not in batch.table.column_names:
        return repeat(tuple(_INITIAL_STATE.values()))
    first_rows = batch.table.take(batch.starts)
    return zip(
        *(
            first_rows[name].fill_null(default).to_pylist()
            for name, default in _INITIAL_STATE.items()
        )
    )


def _build_partial_bars(
    ratio: float, batches: Iterator[GroupedBatch]
) -> Iterator[Columns]:
    """Emit a partial aggregate of each bar for every slice and batch it spans."""
    for batch in batches:
        index = _BarBoundaryIndex(batch, ratio)
        first_rows = []
        bar_numbers = []
        for (start, stop), entry_state in zip(batch.spans(), _read_entry_states(batch)):
            if start > 0 or not batch.is_continued:
                state = entry_state
            num_closed, low, high = state
            bar_starts = [
                start,
                *index.bar_starts(index.after_open_bar(start, stop, low, high), stop),
            ]
            num_bars = len(bar_starts) - (bar_starts[-1] == stop)
            first_rows += bar_starts[:num_bars]
            bar_numbers += range(num_closed + 1, num_closed + 1 + num_bars)
        # Only the batch's last slice can continue into the next batch.
        carried_range = (low, high) if len(bar_starts) == 1 else ()
        state = (
            num_closed + len(bar_starts) - 1,
            *index.widened(bar_starts[-1], stop, *carried_range),
        )

        price = index.values
        volume = batch.values("volume")
        first_rows = np.array(first_rows)
        last_rows = np.append(first_rows[1:], len(price)) - 1
        yield {
            **_slice_keys(batch, first_rows),
            "bar_no": bar_numbers,
            "start_time": batch.array("timestamp").take(first_rows),
            "end_time": batch.array("timestamp").take(last_rows),
            "tick_count": last_rows - first_rows + 1,
            "open_price": price[first_rows],
            "high_price": np.maximum.reduceat(price, first_rows),
            "low_price": np.minimum.reduceat(price, first_rows),
            "close_price": price[last_rows],
            # NumPy overflows silently, so sum the 32-bit halves separately and combine in Spark.
            "volume_upper": np.add.reduceat(volume >> 32, first_rows),
            "volume_lower": np.add.reduceat(volume & 0xFFFFFFFF, first_rows),
        }
