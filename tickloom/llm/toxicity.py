"""Toxicity scoring with two Kneser-Ney word models, trained on toxic and on ordinary text.

The raw score is the per-word log-likelihood ratio of the two models. Toxic examples are scarce, so
independently trained models would differ mostly by noise. They therefore pool their sparse counts:

- A word has per-class counts only if its document frequency is significantly, and several times,
  higher in toxic texts. Any other word backs off to its stem (its first few letters) if the words
  with that stem pass the same test together. This covers rare and unseen variants of an insult.
- All remaining words back off to one out-of-vocabulary (OOV) symbol, within which they have their
  pooled frequency in both models.
- Below unigrams, both models back off to the same pooled continuation counts, so an n-gram that is
  unseen in one class still gets a reliable probability estimate in that class.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, explode, lit, xxhash64
from xxhash import xxh64_intdigest

from tickloom.functions.columns import named
from tickloom.llm import kneser_ney
from tickloom.llm.batches import decoded, map_texts, split_batches, text_bytes
from tickloom.llm.words import window_hashes, word_hashes
from tickloom.session import shuffle_partitions
from tickloom.sources.folder import Folder
from tickloom.sources.scratch import materialize

_MODEL_FILE = "toxicity.json"
_CLASSES = ("toxic", "ordinary")
_FORMS = ("word", "stem")
# Also marks text boundaries, so that neither model learns from text length.
_OOV_SYMBOL = 0
# A word counts once per distinct n-gram of this length, so duplicated text cannot inflate counts.
_CONTEXT_WORDS = 5
_STEM_LENGTH = 4
_ASCII_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
# Latin-1 marks, general punctuation, CJK punctuation and emoji.
_UNICODE_PUNCTUATION = re.compile(
    r"[\x80-\xbf\u2000-\u2bff\u3000-\u303f\U0001f000-\U0001faff]"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and a logistic calibration of their log-likelihood ratio."""

    telling_symbols: Broadcast
    models: kneser_ney.NgramLookup
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self) -> Column:
        """Return toxic minus ordinary log-likelihood per word of `text`; null if it has no words."""

        def compute_log_ratios(texts: list[bytes]) -> pa.Array:
            symbols = [
                _encode_with_backoff(text, self.telling_symbols.value) for text in texts
            ]
            toxic, ordinary = (
                self.models.look_up(symbols, [_model_id(name)] * len(texts)).field(
                    "total"
                )
                for name in _CLASSES
            )
            word_counts = np.array([len(text) for text in symbols])
            return pc.if_else(
                word_counts > 0,
                pc.divide(pc.subtract(toxic, ordinary), word_counts + 1),
                None,
            )

        return map_texts(compute_log_ratios, pa.float64())

    def score(self) -> Column:
        """Return the probability that `text` is toxic. A text without words scores 0."""
        log_odds = self.slope * self.log_ratio() + self.intercept
        return coalesce(1 / (1 + exp(-log_odds)), lit(0.0))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, keeping all columns."""
        return docs.filter(self.score() < threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder, which must not already contain a toxicity model."""
        keys, weights = self.models.arrays.value
        arrays = {
            "symbols": self.telling_symbols.value,
            "keys": keys,
            "weights": weights,
        }
        payload = {name: array.tolist() for name, array in arrays.items()}
        payload |= {
            "order": self.models.order,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        Folder(spark, folder).create_text(_MODEL_FILE, json.dumps(payload))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a saved model. It reproduces the original model's scores exactly."""
        payload = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
        broadcast = spark.sparkContext.broadcast
        arrays = [
            np.array(payload["keys"], np.int64),
            np.array(payload["weights"], np.float64),
        ]
        models = kneser_ney.NgramLookup(broadcast(arrays), payload["order"])
        symbols = broadcast(np.array(payload["symbols"], np.int32))
        return ToxicityModel(symbols, models, payload["slope"], payload["intercept"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    significance: float = 15.14,
    min_lift: float = 4.0,
    max_class_documents: int = 10_000,
) -> ToxicityModel:
    """Fit a model on the `text` of the documents that `labels` marks as `toxic` 1 or 0.

    Each class is sampled down to the `max_class_documents` ids with the lowest hash, which bounds
    the size of the broadcast model. To get per-class counts, a word or stem needs a G statistic of
    at least `significance` (15.14 corresponds to p = 0.0001) and `min_lift` times its frequency in
    ordinary text, counting each word once per text. Null ids and labels are ignored, duplicate rows
    count once, and an id with conflicting labels is treated as toxic. If either class has no
    examples, every text scores below 0.5.
    """
    examples = _select_training_examples(docs, labels, max_class_documents)
    ngrams = _distinct_ngrams(examples, order)
    vocabulary = _select_discriminative_symbols(ngrams, significance, min_lift)
    counts = kneser_ney.adjusted_counts(
        _count_ngrams_by_class(ngrams, vocabulary, order)
    )
    symbols = np.sort(vocabulary.toArrow()["symbol"].to_numpy())
    models = kneser_ney.estimate(
        counts, order, 1 / (len(symbols) + 2), _shared_base_distribution(counts)
    )
    uncalibrated = ToxicityModel(
        docs.sparkSession.sparkContext.broadcast(symbols), models.broadcast()
    )
    return ToxicityModel(
        uncalibrated.telling_symbols,
        uncalibrated.models,
        *_calibrate(examples, uncalibrated),
    )


def _model_id(name: str) -> int:
    """Hash the name to the same value as Spark's `xxhash64`."""
    return int(np.uint64(xxh64_intdigest(name.encode(), 42)).view(np.int64))


def _hash_words_and_stems(text: bytes) -> np.ndarray:
    """Lowercase and strip punctuation, then return (even word hash, odd stem hash) per word."""
    if not text.isascii():
        text = _UNICODE_PUNCTUATION.sub(" ", decoded(text).lower()).encode()
    words = text.lower().translate(_ASCII_PUNCTUATION_TO_SPACES).decode().split()
    word_ids, stem_ids = (
        (word_hashes(forms) >> np.uint64(34)).astype(np.int32)
        for forms in (words, [word[:_STEM_LENGTH] for word in words])
    )
    return np.stack([2 * np.maximum(word_ids, 1), 2 * stem_ids + 1], axis=1)


def _encode_with_backoff(text: bytes, vocabulary: np.ndarray) -> np.ndarray:
    """Encode each word using the vocabulary, backing off to its stem and then to the OOV symbol."""
    forms = _hash_words_and_stems(text)
    candidates = (
        vocabulary.take(np.searchsorted(vocabulary, forms), mode="clip")
        if len(vocabulary)
        else 0
    )
    word_ids, stem_ids = np.where(candidates == forms, forms, _OOV_SYMBOL).T
    return np.where(word_ids == _OOV_SYMBOL, stem_ids, word_ids).view(np.uint32)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    labels_by_doc = labels.filter(
        "doc_id IS NOT NULL AND int(toxic) IN (0, 1)"
    ).groupBy("doc_id")
    classes = labels_by_doc.agg(
        *named(model="IF(max(int(toxic)) = 1, 'toxic', 'ordinary')")
    )
    toxic, ordinary = (
        classes.filter(col("model") == name)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
        for name in _CLASSES
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(ordinary)), "doc_id"
    )
    repartitioned = texts.repartition(
        shuffle_partitions(docs.sparkSession), "doc_id", "text"
    )
    return materialize(
        repartitioned.distinct().selectExpr("model = 'toxic' AS toxic", "text")
    )


def _distinct_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return the n-grams of each class, deduplicated by context.

    `word0` and `stem0` hold the last word, `word1` and `stem1` the previous word, and so on.
    `is_debut` is true if the n-gram ends with a word's first occurrence in at least one text.
    """
    width = max(_CONTEXT_WORDS, order)
    boundary = np.zeros((width - 1, 2), np.int32)
    ngram_columns = [f"{form}{lag}" for lag in range(order) for form in _FORMS]

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = map(_hash_words_and_stems, batch["text"].to_pylist())
            texts = [np.concatenate([text, boundary]) for text in texts]
            forms = np.concatenate([boundary, *texts])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            contexts = window_hashes(forms[:, 0].view(np.uint32), width) >> np.uint64(
                33
            )
            ngrams = np.hstack([np.roll(forms, lag, axis=0) for lag in range(order)])[
                width - 1 :
            ]
            yield pa.record_batch(
                {
                    "toxic": np.repeat(is_toxic, [len(text) for text in texts]),
                    "is_debut": np.concatenate(
                        [_is_first_occurrence(text[:, 0]) for text in texts]
                    ),
                    "context": contexts.astype(np.int32),
                    **dict(zip(ngram_columns, ngrams.T)),
                }
            )

    schema = (
        "toxic boolean, is_debut boolean, context int, "
        + " int, ".join(ngram_columns)
        + " int"
    )
    occurrences = examples.select("toxic", text_bytes().alias("text")).mapInArrow(
        extract_ngrams, schema
    )
    deduplicated = occurrences.groupBy("toxic", "context", *ngram_columns).agg(
        *named(is_debut="max(is_debut)")
    )
    return materialize(deduplicated.drop("context"))


def _is_first_occurrence(words: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(words), bool)
    mask[np.unique(words, return_index=True)[1]] = True
    return mask & (words != _OOV_SYMBOL)


def _select_discriminative_symbols(
    ngrams: DataFrame, significance: float, min_lift: float
) -> DataFrame:
    """Return the words and stems significantly overrepresented in toxic texts, as `symbol`."""
    first_occurrences = ngrams.filter("is_debut")
    count_exprs = named(toxic="count_if(toxic)", ordinary="count_if(NOT toxic)")
    totals = [total + 1 for total in first_occurrences.agg(*count_exprs).first()]
    g_test_terms = [
        f"IF({name} = 0, 0, {name} * ln({name} / (toxic + ordinary) / {total / sum(totals)}D))"
        for name, total in zip(_CLASSES, totals)
    ]
    symbols = first_occurrences.selectExpr(
        "toxic", "explode(array(word0, stem0)) AS symbol"
    )
    counts = symbols.groupBy("symbol").agg(*count_exprs)
    high_lift = counts.filter(
        f"toxic / {totals[0]} >= {min_lift}D * ordinary / {totals[1]}"
    )
    significant = high_lift.filter(
        f"2 * ({' + '.join(g_test_terms)}) >= {significance}"
    )
    return materialize(significant.select("symbol"))


def _count_ngrams_by_class(
    ngrams: DataFrame, vocabulary: DataFrame, order: int
) -> DataFrame:
    """Count n-grams per class, applying the same word backoff as scoring does."""
    symbol_exprs = []
    for lag in reversed(range(order)):
        for column in (f"{form}{lag}" for form in _FORMS):
            lookup = vocabulary.selectExpr(
                f"symbol AS {column}", f"symbol AS own_{column}"
            )
            ngrams = ngrams.join(F.broadcast(lookup), column, "left")
        symbol_exprs.append(f"coalesce(own_word{lag}, own_stem{lag}, {_OOV_SYMBOL})")
    model_expr = f"IF(toxic, {_model_id('toxic')}L, {_model_id('ordinary')}L)"
    return ngrams.groupBy(
        *named(model=model_expr, gram=f"array({', '.join(symbol_exprs)})")
    ).count()


def _shared_base_distribution(counts: DataFrame) -> DataFrame:
    """Return each symbol's share of the pooled continuation counts, identical for both models."""
    pooled = (
        counts.filter("size(gram) = 1")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    total = pooled.agg(F.sum("count")).first()[0] or 1
    models = explode(lit([_model_id(name) for name in _CLASSES])).alias("model")
    return pooled.select(models, "gram", (col("count") / total).alias("probability"))


def _calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit a logistic slope and intercept so that a 0.5 threshold minimises misclassifications."""
    scored = examples.select(model.log_ratio().alias("ratio"), "toxic")
    scored = scored.toArrow().drop_null().sort_by("ratio")
    ratios = scored["ratio"].to_numpy()
    is_toxic = scored["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return 0.0, -1.0
    # Take the median of the thresholds with the fewest errors for the widest margin on both sides.
    thresholds = np.linspace(
        np.median(ratios[~is_toxic]), np.median(ratios[is_toxic]), 201
    )[1:-1]
    false_negatives = np.searchsorted(ratios[is_toxic], thresholds)
    errors = false_negatives - np.searchsorted(ratios[~is_toxic], thresholds)
    threshold = np.median(thresholds[errors == errors.min()])
    # Platt's smoothed targets keep the slope finite when the classes are perfectly separable.
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    slopes = np.geomspace(0.1, 1000, 41)
    logits = slopes[:, None] * (ratios - threshold)
    slope = slopes[(np.logaddexp(0, logits) - targets * logits).sum(axis=1).argmin()]
    return float(slope), float(-slope * threshold)
