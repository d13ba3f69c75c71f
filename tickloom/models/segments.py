"""Segments of stocks that are alike in volatility, liquidity and daily range."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tickloom.functions.columns import named
from tickloom.models.store import with_features
from tickloom.operators.bars import (
    MAX_PLAUSIBLE_RETURN,
    MIN_RETURNS,
    clean_bars,
    with_returns,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Layout, Table

SEGMENT_CENTROIDS = Layout(
    "segment int, symbols bigint, volatility double, log_turnover double, mean_range double"
)

_PLAUSIBLE_RETURN = (
    f"IF(abs(daily_return) <= {MAX_PLAUSIBLE_RETURN}, daily_return, NULL)"
)
_FEATURES = {
    "volatility": f"stddev_samp({_PLAUSIBLE_RETURN})",
    "log_turnover": "log1p(avg(close_price * total_volume))",
    "mean_range": "avg((high_price - low_price) / close_price)",
}


def segment_symbols(
    gold: DataFrame, centres: Table, segments: int = 4, starts: int = 5
) -> DataFrame:
    """Cluster the symbols that have enough returns by their standardised traits.

    K-means can settle badly, so the best of several `starts` is taken. The mean traits of each
    segment are written to `centres`.
    """
    traits = materialize(
        with_returns(clean_bars(gold))
        .groupBy("symbol")
        .agg(*named(**_FEATURES, returns=f"count({_PLAUSIBLE_RETURN})"))
        .filter(f"returns >= {MIN_RETURNS}")
        .drop("returns")
    )
    moments = (f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    scales = traits.selectExpr(*moments).first()
    standardised = [
        f"({name} - {mean}D) / {spread}D"
        for name, (mean, spread) in zip(_FEATURES, scales)
        if spread
    ]
    if standardised:
        points = with_features(traits, standardised)
        assigned = (
            _fit_best_kmeans(points, segments, starts)
            .transform(points)
            .drop("features")
        )
    else:
        assigned = traits.selectExpr("*", "0 AS segment")

    means = {name: f"avg({name})" for name in _FEATURES}
    centres.overwrite(
        assigned.groupBy("segment").agg(*named(symbols="count(*)", **means))
    )
    return assigned


def _fit_best_kmeans(points: DataFrame, segments: int, starts: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, maxIter=100, seed=seed, predictionCol="segment").fit(
            points
        )

    # Each start is a chain of short jobs, so side by side they take little longer than one.
    with ThreadPoolExecutor(starts) as pool:
        return min(
            pool.map(fit, range(starts)), key=lambda model: model.summary.trainingCost
        )
