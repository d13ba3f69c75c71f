"""Rank symbol-days by intraday anomaly score for market surveillance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    time_bucket_index,
)
from tickloom.operators.ordered import in_order
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.scratch import materialize

_SLOT_SECONDS = 30 * SECONDS_PER_MINUTE

# Each signal's daily aggregate and a floor added to its interquartile range (IQR), so that small
# deviations do not cause false positives for symbols with little day-to-day variation.
SIGNALS = {
    "sudden_move": ("coalesce(max(abs(move)), 0)", 0.005),
    "reversal": ("max(level) - min(level) - abs(coalesce(sum(move), 0))", 0.005),
    "closing_move": ("coalesce(abs(max_by(move, slot)), 0)", 0.005),
    "volume_surge": ("log1p(sum(volume))", 0.25),
    "volume_timing": ("sum(greatest(share - usual_share, 0))", 0.05),
}

# Tick count at which a day's score is halved, since signals from few ticks are unreliable.
_HALF_WEIGHT_TICKS = 10


def score_daily_anomalies(silver: DataFrame) -> DataFrame:
    """Return each symbol-day's anomaly `score`, overall rank (`place`) and strongest signal.

    Ticks are aggregated into 30-minute volumes and median prices, which are robust to isolated bad
    ticks. Each signal is reported as its deviation from the symbol's median, in IQRs. The score
    sums positive deviations on a log scale, so several anomalous signals outrank one extreme one.
    """
    quartiles = {
        f"usual_{name}": f"percentile({name}, array(0.25, 0.5, 0.75)) OVER (PARTITION BY symbol)"
        for name in SIGNALS
    }
    deviations = {
        name: f"({name} - usual_{name}[1]) / (usual_{name}[2] - usual_{name}[0] + {iqr_floor}D)"
        for name, (_, iqr_floor) in SIGNALS.items()
    }
    raw_score = " + ".join(f"log1p(pow(greatest({name}, 0), 2))" for name in SIGNALS)
    signal_structs = ", ".join(
        f"struct({name} AS distance, '{name}' AS name)" for name in SIGNALS
    )
    scored = materialize(
        _compute_daily_signals(silver)
        .select("*", *named(**quartiles))
        .select("date", "symbol", "tick_count", *named(**deviations))
        .select(
            "*",
            *named(
                score=f"({raw_score}) * tick_count / (tick_count + {_HALF_WEIGHT_TICKS})",
                main_signal=f"greatest({signal_structs}).name",
            ),
        )
    )
    by_score = in_order(scored, [], ["score", "date", "symbol"])
    ranked = by_score.with_totals(from_here={"place": ("sum", "1")})
    return ranked.selectExpr(
        "place", "date", "symbol", "score", "main_signal", "tick_count", *SIGNALS
    )


def _compute_daily_signals(silver: DataFrame) -> DataFrame:
    slot = f"pmod({time_bucket_index('timestamp', _SLOT_SECONDS)}, {SECONDS_PER_DAY // _SLOT_SECONDS})"
    log_median_price = "ln(percentile_approx(price, 0.5, 200))"
    day_partition = "PARTITION BY symbol, date"
    return (
        filter_usable_ticks(silver)
        .groupBy("symbol", "date", *named(slot=slot))
        .agg(*named(level=log_median_price, volume="sum(volume)", ticks="count(*)"))
        .repartition("symbol")
        .selectExpr(
            "*",
            f"level - lag(level) OVER ({day_partition} ORDER BY slot) AS move",
            f"coalesce(try_divide(volume, sum(volume) OVER ({day_partition})), 0) AS share",
        )
        .selectExpr(
            "*",
            "sum(share) OVER (PARTITION BY symbol, slot)"
            " / greatest(sum(share) OVER (PARTITION BY symbol), 1) AS usual_share",
        )
        .groupBy("symbol", "date")
        .agg(
            *named(
                tick_count="sum(ticks)",
                **{name: sql for name, (sql, _) in SIGNALS.items()},
            )
        )
    )
