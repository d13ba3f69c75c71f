"""Train and apply the models on a data directory. Fitted models are saved to scratch paths."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import (
    factors,
    forecasts,
    portfolio,
    segments,
    surveillance,
    volatility,
)
from tickloom.models.misprints import BadTickModel
from tickloom.sources.dataset import load
from tickloom.sources.scratch import new_scratch_path, new_scratch_table

VERDICT_CUTOFF = datetime(2025, 3, 19, tzinfo=UTC)
FORECAST_CUTOFF = date(2024, 12, 1)


def bad_tick_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = VERDICT_CUTOFF
) -> DataFrame:
    """Train on analyst labels and predict the probability that each streamed tick is bad."""
    model = BadTickModel(
        load(spark, data_dir, "bronze_ticks"), new_scratch_path(spark, "misprints")
    )
    model.train(load(spark, data_dir, "tick_reviews"), before=cutoff)
    return model.score()


def next_day_direction(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return the probability that each symbol's next close is higher, with the actual outcome."""
    gold = load(spark, data_dir, "gold_bars")
    return forecasts.forecast_direction(
        gold, new_scratch_path(spark, "direction"), cutoff
    )


def next_day_volume(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return each symbol's forecast and actual next-day volume."""
    gold = load(spark, data_dir, "gold_bars")
    return forecasts.forecast_volume(gold, new_scratch_path(spark, "volume"), cutoff)


def next_session_outlook(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast up-move probability and volume for the day after each symbol's latest bar."""
    gold = load(spark, data_dir, "gold_bars")
    direction_dir = new_scratch_path(spark, "direction")
    volume_dir = new_scratch_path(spark, "volume")
    forecasts.forecast_direction(gold, direction_dir, cutoff)
    forecasts.forecast_volume(gold, volume_dir, cutoff)
    return forecasts.outlook(gold, direction_dir, volume_dir)


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into four segments by volatility, liquidity and daily range."""
    gold = load(spark, data_dir, "gold_bars")
    return segments.segment_symbols(
        gold, new_scratch_table(spark, segments.SEGMENT_CENTROIDS)
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loadings on the market's top three statistical risk factors."""
    return factors.compute_risk_factors(load(spark, data_dir, "gold_bars"))


def garch_volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's fitted GARCH parameters and next-day variance forecast."""
    return volatility.forecast_garch_variance(load(spark, data_dir, "gold_bars"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's history into calm and turbulent volatility regimes."""
    return volatility.detect_regimes(load(spark, data_dir, "gold_bars"))


def unusual_trading_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbol-days by the anomaly score of their intraday prices and volumes."""
    return surveillance.score_daily_anomalies(load(spark, data_dir, "silver_ticks"))


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's weight in the long-only minimum-variance portfolio."""
    return portfolio.min_variance_weights(load(spark, data_dir, "gold_bars"))
