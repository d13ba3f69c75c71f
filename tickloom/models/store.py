"""Helpers to train, evaluate and persist models along with their evaluation reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.columns import named
from tickloom.sources.folder import Folder

log = logging.getLogger(__name__)

_SCORE_BINS = 100_000


def model_path(model_dir: str) -> str:
    """Return the path of the saved Spark model within `model_dir`."""
    return f"{model_dir}/model"


def has_model(spark: SparkSession, model_dir: str) -> bool:
    """Return False if there was no usable training data; scoring then uses a fallback rule."""
    return Folder(spark, model_path(model_dir)).exists()


def save_report(
    spark: SparkSession, model_dir: str, report: Mapping[str, object]
) -> None:
    """Log and save the model's evaluation metrics on the holdout set."""
    log.info("quality of the model in %s: %s", model_dir, report)
    Folder(spark, model_dir).create_text("report.json", json.dumps(report))


def load_report(spark: SparkSession, model_dir: str) -> dict:
    """Load the evaluation report saved during training."""
    return json.loads(Folder(spark, model_dir).read_text("report.json"))


def require_trained(spark: SparkSession, model_dir: str) -> None:
    """Raise if the report is missing, which means the path is wrong or training did not finish."""
    if not Folder(spark, model_dir).exists("report.json"):
        raise FileNotFoundError(f"no model has been trained into {model_dir}")


def with_features(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add the `features` vector column that Spark ML estimators expect."""
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(expressions)})"))
    )


def train_classifier(
    train_df: DataFrame, label: str, model_dir: str, penalty: float
) -> None:
    """Fit and save a logistic regression on `features` if both classes are present."""
    labelled = train_df.selectExpr("features", f"double({label}) AS label")
    if labelled.selectExpr("min(label) < max(label)").first()[0]:
        model = LogisticRegression(regParam=penalty, maxIter=50, tol=1e-5).fit(labelled)
        model.save(model_path(model_dir))
    else:
        log.warning(
            "no model for %s: the training cases do not show both outcomes", model_dir
        )


def with_probability(
    df: DataFrame, model_dir: str, output_col: str, fallback: str
) -> DataFrame:
    """Add the saved classifier's probability, or the fallback expression if there is no model."""
    if not has_model(df.sparkSession, model_dir):
        return df.withColumn(output_col, expr(fallback))
    scored = LogisticRegressionModel.load(model_path(model_dir)).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def area_under_roc(df: DataFrame, label: str, **scores: str) -> dict[str, float | None]:
    """Return the ROC AUC for each score in [0, 1], or None if either class is missing.

    Scores are bucketed into narrow fixed-width bins, so all AUCs take one pass and no global sort.
    """
    stack_args = ", ".join(
        f"'{name}', int({sql} * {_SCORE_BINS})" for name, sql in scores.items()
    )
    negatives_below = (
        "sum(negatives) OVER (PARTITION BY score ORDER BY level) - negatives / 2"
    )
    auc_df = (
        df.selectExpr(
            f"{label} AS label", f"stack({len(scores)}, {stack_args}) AS (score, level)"
        )
        .groupBy("score", "level")
        .agg(*named(positives="count_if(label)", negatives="count_if(NOT label)"))
        .selectExpr("*", f"positives * ({negatives_below}) AS wins")
        .groupBy("score")
        .agg(
            *named(
                area="try_divide(sum(wins), double(sum(positives)) * sum(negatives))"
            )
        )
    )
    return {**dict.fromkeys(scores), **dict(auc_df.collect())}
