"""Bad tick detection for streamed prices, trained on analyst labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.columns import named
from tickloom.functions.times import SECONDS_PER_MINUTE, time_bucket_index
from tickloom.models.store import (
    area_under_roc,
    require_trained,
    save_report,
    train_classifier,
    with_features,
    with_probability,
)
from tickloom.operators.lookup import LookupTable
from tickloom.operators.validation import filter_usable_ticks
from tickloom.sources.layers import TICK_COLUMNS
from tickloom.sources.scratch import materialize

_HALF_HOUR = time_bucket_index("timestamp", 30 * SECONDS_PER_MINUTE)
_MEDIAN_PRICE = "percentile_approx(price, 0.5, 200)"

# Buckets with fewer ticks fall back to the daily median, as their own median could be a bad tick.
_MIN_LOCAL_TICKS = 5


def _scaled_deviation_sql(median: str, half_saturation: float) -> str:
    """Build SQL scaling the log distance from the median to [0, 1]; 0.5 at `half_saturation`."""
    distance = f"abs(ln(price) - ln(coalesce({median}, price)))"
    return f"({distance} / ({distance} + {half_saturation}D))"


_BASELINE = _scaled_deviation_sql("day_median", 0.03)
_FEATURES = [
    _BASELINE,
    _scaled_deviation_sql("day_median", 0.2),
    _scaled_deviation_sql("local_median", 0.005),
    _scaled_deviation_sql("local_median", 0.03),
]


class BadTickModel:
    """Classifies ticks by price deviation from the symbol's daily and half-hourly medians."""

    def __init__(self, bronze: DataFrame, folder: str):
        self._folder = folder
        self._ticks = filter_usable_ticks(bronze)
        daily_medians = self._ticks.groupBy("symbol", "date").agg(
            *named(day_median=_MEDIAN_PRICE)
        )
        half_hour_medians = self._ticks.groupBy(
            "symbol", "date", *named(period=_HALF_HOUR)
        ).agg(
            *named(median=f"IF(count(*) >= {_MIN_LOCAL_TICKS}, {_MEDIAN_PRICE}, NULL)")
        )
        medians = half_hour_medians.join(daily_medians, ["symbol", "date"]).selectExpr(
            "symbol",
            "period",
            "day_median",
            "coalesce(median, day_median) AS local_median",
        )
        self._medians = LookupTable(materialize(medians), ["symbol", "period"])

    def train(self, reviews: DataFrame, before: datetime) -> dict[str, float | None]:
        """Fit and save the model on labelled ticks earlier than `before`; evaluate on the rest."""
        labelled = materialize(
            self._describe(filter_usable_ticks(reviews).filter("is_bad IS NOT NULL"))
        )
        is_train = col("timestamp") < before
        train_classifier(
            labelled.filter(is_train), "is_bad", self._folder, penalty=0.02
        )
        scored = with_probability(
            labelled.filter(~is_train), self._folder, "bad_score", _BASELINE
        )
        report = area_under_roc(
            scored, "is_bad", auc="bad_score", baseline_auc=_BASELINE
        )
        save_report(reviews.sparkSession, self._folder, report)
        return report

    def score(self) -> DataFrame:
        """Return every distinct usable bronze tick with its `bad_score` from the saved model."""
        require_trained(self._ticks.sparkSession, self._folder)
        ticks = self._describe(self._ticks.selectExpr(*TICK_COLUMNS).distinct())
        scored = with_probability(ticks, self._folder, "bad_score", _BASELINE)
        return scored.selectExpr(*TICK_COLUMNS, "bad_score")

    def _describe(self, ticks: DataFrame) -> DataFrame:
        bucketed = ticks.selectExpr("*", f"{_HALF_HOUR} AS period")
        return with_features(self._medians.join(bucketed, "left"), _FEATURES)
