"""Forecasts of a symbol's next daily bar.

Each example is a bar labelled from the following bar. To avoid look-ahead bias, features use no
future data and models are trained only on examples whose label was known before the cutoff. Later
examples form an out-of-sample test set.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.columns import named
from tickloom.models.store import (
    area_under_roc,
    has_model,
    model_path,
    require_trained,
    save_report,
    train_classifier,
    with_features,
    with_probability,
)
from tickloom.operators.bars import (
    SYMBOL_WINDOW,
    MAX_PLAUSIBLE_RETURN,
    clean_bars,
    trailing_window,
    with_returns,
)
from tickloom.sources.scratch import materialize

_PLAUSIBLE_RETURN = f"IF(abs(daily_return) <= {MAX_PLAUSIBLE_RETURN}, daily_return, 0D)"

# Features are normalised by per-symbol rolling baselines, so one model covers all symbols, even
# unseen ones. The constant avoids a near-zero denominator when the history is flat or short.
_ROLLING_BASELINES = {
    "usual_move": f"avg(abs(move)) OVER {trailing_window(20)} + 0.005D",
    "level": f"avg(size) OVER {trailing_window(30)}",
}
_DIRECTION_FEATURES = {
    "move_today": "tanh(move / usual_move / 2)",
    "move_yesterday": f"tanh(lag(move, 1, 0D) OVER {SYMBOL_WINDOW} / usual_move / 2)",
    "move_this_week": f"tanh(avg(move) OVER {trailing_window(5)} / usual_move)",
}
_VOLUME_FEATURES = {
    "size_today": "size - level",
    "size_yesterday": f"coalesce(lag(size) OVER {SYMBOL_WINDOW} - level, 0)",
    "size_this_week": f"avg(size) OVER {trailing_window(5)} - level",
    "price_move": "abs(move)",
}


def forecast_direction(gold: DataFrame, folder: str, cutoff: date) -> DataFrame:
    """Train and save a classifier for whether the next close is higher, then score the test set."""
    train_df, test_df = _train_test_split(
        gold,
        cutoff,
        **_DIRECTION_FEATURES,
        went_up=f"lead(close_price) OVER {SYMBOL_WINDOW} > close_price",
        own_return="coalesce(daily_return, 0)",
    )
    train_classifier(
        with_features(train_df, _DIRECTION_FEATURES), "went_up", folder, penalty=0.01
    )
    scored = _with_up_probability(test_df, folder)
    report = area_under_roc(
        scored,
        "went_up",
        auc="up_probability",
        baseline_auc="(1 + tanh(10 * own_return)) / 2",
    )
    save_report(gold.sparkSession, folder, report)
    return scored.selectExpr("date", "symbol", "went_up", "up_probability")


def forecast_volume(gold: DataFrame, folder: str, cutoff: date) -> DataFrame:
    """Train and save a regression model for the next bar's volume, then score the test set."""
    next_volume = f"lead(total_volume) OVER {SYMBOL_WINDOW}"
    train_df, test_df = _train_test_split(
        gold, cutoff, **_VOLUME_FEATURES, level="level", next_volume=next_volume
    )
    labelled = with_features(train_df, _VOLUME_FEATURES).selectExpr(
        "features", "log1p(next_volume) - level AS label"
    )
    if labelled.selectExpr("stddev_pop(label) > 1e-6").first()[0]:
        GeneralizedLinearRegression(regParam=1e-4).fit(labelled).save(
            model_path(folder)
        )

    scored = _with_predicted_volume(test_df, folder)
    metrics = named(
        cases="count(*)",
        log_mse="avg(pow(log1p(predicted_volume) - log1p(next_volume), 2))",
        baseline_log_mse="avg(pow(level + size_today - log1p(next_volume), 2))",
    )
    save_report(gold.sparkSession, folder, scored.agg(*metrics).first().asDict())
    return scored.selectExpr("date", "symbol", "next_volume", "predicted_volume")


def outlook(gold: DataFrame, direction_folder: str, volume_folder: str) -> DataFrame:
    """Forecast each symbol's next bar with the saved models. `as_of` is its latest bar's date."""
    require_trained(gold.sparkSession, direction_folder)
    require_trained(gold.sparkSession, volume_folder)
    return (
        _build_bar_features(
            gold, **_DIRECTION_FEATURES, **_VOLUME_FEATURES, level="level"
        )
        .filter("next_date IS NULL")
        .transform(_with_up_probability, direction_folder)
        .transform(_with_predicted_volume, volume_folder)
        .selectExpr("symbol", "date AS as_of", "up_probability", "predicted_volume")
    )


def _with_up_probability(bars: DataFrame, folder: str) -> DataFrame:
    examples = with_features(bars, _DIRECTION_FEATURES)
    return with_probability(examples, folder, "up_probability", fallback="0.5D")


def _with_predicted_volume(bars: DataFrame, folder: str) -> DataFrame:
    if has_model(bars.sparkSession, folder):
        model = GeneralizedLinearRegressionModel.load(model_path(folder))
        scored = model.transform(with_features(bars, _VOLUME_FEATURES))
    else:
        scored = bars.selectExpr("*", "0D AS prediction")
    # Volumes are 64-bit integers, so clamp the log volume to [0, 44].
    volume_expr = "expm1(least(greatest(level + prediction, 0), 44))"
    return scored.selectExpr("*", f"{volume_expr} AS predicted_volume")


def _build_bar_features(gold: DataFrame, **columns: str) -> DataFrame:
    return (
        with_returns(clean_bars(gold))
        .select("*", *named(move=_PLAUSIBLE_RETURN, size="log1p(total_volume)"))
        .select("*", *named(**_ROLLING_BASELINES))
        .select(
            "date",
            "symbol",
            *named(next_date=f"lead(date) OVER {SYMBOL_WINDOW}", **columns),
        )
    )


def _train_test_split(
    gold: DataFrame, cutoff: date, **columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split examples into train (next bar before the cutoff) and test (dated on or after it)."""
    examples = materialize(
        _build_bar_features(gold, **columns).filter("next_date IS NOT NULL")
    )
    return examples.filter(col("next_date") < cutoff), examples.filter(
        col("date") >= cutoff
    )
