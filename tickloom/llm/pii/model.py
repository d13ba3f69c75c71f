"""Gradient-boosted trees that classify PII candidates, trained with MLlib and evaluated as SQL."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from math import log

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod

from tickloom.llm.pii.candidates import (
    FEATURE_ARRAY,
    CANDIDATE_GENERATORS,
    PII_KINDS,
    candidates_sql,
    candidate_kind_sql,
    sql_let,
)
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.sources.folder import Folder
from tickloom.sources.scratch import materialize

_MODEL_FILE = "personal-data.json"


@dataclass(frozen=True)
class PiiModel:
    """The ensemble's margin as SQL over the feature array `x`, with a threshold per PII kind."""

    margin: str
    thresholds: dict[str, float]

    def accepts(self) -> str:
        """Return a SQL predicate that is true if the candidate `c` should be redacted."""
        rule_cases = " ".join(
            f"WHEN {generator_id} THEN {generator.rule}"
            for generator_id, generator in enumerate(CANDIDATE_GENERATORS)
            if generator.rule
        )
        thresholds = ", ".join(
            f"{self.thresholds[generator.kind]}D" for generator in CANDIDATE_GENERATORS
        )
        meets_threshold = f"{sql_let('x', FEATURE_ARRAY, self.margin)} >= array({thresholds})[c.generator]"
        return f"CASE c.generator {rule_cases} ELSE {meets_threshold} END"

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir`, which must not already contain a PII model."""
        Folder(spark, model_dir).create_text(_MODEL_FILE, json.dumps(asdict(self)))

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> PiiModel:
        """Load a saved model. Its trees are executed as SQL, so only load from trusted sources."""
        return PiiModel(**json.loads(Folder(spark, model_dir).read_text(_MODEL_FILE)))


def train_pii_model(
    annotated_df: DataFrame,
    min_probability: float = 0.4,
    num_trees: int = 12,
    max_depth: int = 6,
    max_candidates: int = 200_000,
) -> PiiModel:
    """Fit a model on short annotated texts: `text`, and `spans` of `kind`, `start` and `end`.

    Samples up to `max_candidates` candidates by lowest text hash. Three quarters of the texts train
    the trees. The rest calibrate the margin to a probability using logistic regression with a
    per-kind offset. Each kind's threshold is the margin corresponding to `min_probability`, which
    defaults to below 0.5 because false negatives cost more than false positives. Null `spans` are
    treated as empty.
    """
    labelled_df = (
        _label_candidates(annotated_df).orderBy("text_hash", "x").limit(max_candidates)
    )
    labelled_df = materialize(
        labelled_df.withColumn("calibrates", pmod("text_hash", lit(4)) == 0)
    )
    if labelled_df.select("calibrates", "label").distinct().count() < 4:
        raise ValueError("too few annotated texts with true and with false candidates")

    train_df = labelled_df.filter("NOT calibrates").withColumn(
        "features", array_to_vector("x")
    )
    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=3,
        seed=1,
    )
    gbt_model = gbt.fit(train_df)
    margin = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees)
    )

    kind_one_hot = ", ".join(f"double(kind = '{kind}')" for kind in PII_KINDS)
    features = array_to_vector(
        expr(f"array({sql_let('x', 'x', margin)}, {kind_one_hot})")
    ).alias("features")
    calibrator = LogisticRegression(regParam=0.001, standardization=False, maxIter=15)
    calibration_model = calibrator.fit(
        labelled_df.filter("calibrates").select("label", features)
    )
    slope, *offsets = calibration_model.coefficients.toArray().tolist()
    if slope <= 0:
        raise ValueError(
            "the trees do not tell true from false candidates in held-out texts"
        )
    adjusted_logit = (
        log(min_probability / (1 - min_probability)) - calibration_model.intercept
    )
    thresholds = {
        kind: (adjusted_logit - offset) / slope
        for kind, offset in zip(PII_KINDS, offsets)
    }
    return PiiModel(margin, thresholds)


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> PiiModel:
    """Train a model on synthetic examples. It is corpus-independent, so it is cached per session."""
    return train_pii_model(generate_synthetic_examples(spark))


def _label_candidates(annotated_df: DataFrame) -> DataFrame:
    """Label candidates that have no rule; positives fully contain a span of the same kind."""
    candidates_df = annotated_df.selectExpr(
        "text", "spans", f"explode_outer({candidates_sql('text')}) AS c"
    )
    ids_without_rule = [
        i for i, generator in enumerate(CANDIDATE_GENERATORS) if not generator.rule
    ]
    contains_span = f"span.kind = {candidate_kind_sql('c')} AND c.start <= span.start AND span.end <= c.end"
    return candidates_df.filter(col("c.generator").isin(ids_without_rule)).selectExpr(
        "xxhash64(text) AS text_hash",
        f"{candidate_kind_sql('c')} AS kind",
        f"{FEATURE_ARRAY} AS x",
        f"double(exists(spans, span -> {contains_span}) <=> true) AS label",
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree to SQL. MLlib exposes it to Python only as text, one line per branch or leaf."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_subtree = _tree_to_sql(lines)
    next(lines)
    return f"IF(x[{feature}] <= {threshold}D, {left_subtree}, {_tree_to_sql(lines)})"
