"""Quality filtering by simple text statistics and by n-gram perplexity.

A character-level Kneser-Ney model is trained per language on all of its documents. Characters need
no vocabulary and, unlike words, recur so often that training on a document barely biases its score.
Low-quality text has unusually high or unusually low perplexity, so a document's per-word perplexity
must fall within a band around the median for its language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tickloom.functions.columns import first_match, named
from tickloom.llm import kneser_ney
from tickloom.llm.batches import decoded, map_texts
from tickloom.llm.words import span_mask, window_hashes, word_hashes
from tickloom.operators.lookup import LookupTable
from tickloom.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_NUM_CODE_POINTS = 0x110000
_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    The band extends `deviations` robust standard deviations of the log-perplexity, and at least
    `min_half_width`, on each side of the median. It widens for texts shorter than the median
    length, whose perplexity is noisier.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 5
    deviations: float = 3.0
    min_half_width: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a filter decision for each row of `doc_id`, `text` and `lang`.

    - `n_words`, `word_chars`: number of words, and of code points in those words.
    - `n_symbols`: number of characters from `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by 5-grams that repeat within the text.
    - `base_failed`: whether there are too few words, or too many of them in repeated 5-grams.
    - `perplexity`: per-word perplexity. Its bounds, `min_perplexity` and `max_perplexity`, come
      from all documents in the same language that pass the base rules (null if none does).
    - `kept`, `reason`: whether the document passes, and the rejection reason if it does not.

    Null and empty texts fail the minimum word count. A null language forms its own group. Duplicate
    rows are counted and evaluated once per occurrence.
    """
    texts_df = docs.select("doc_id", "text", col("lang").alias("model"))
    counts = kneser_ney.adjusted_counts(
        kneser_ney.count_ngrams(texts_df, characters, rules.order)
    )
    models = kneser_ney.estimate(counts, rules.order, unseen=1 / (_NUM_CODE_POINTS + 1))
    statistics = map_texts(
        _compute_text_statistics, pa.struct(dict.fromkeys(STATISTICS, pa.int64()))
    )
    scored_df = models.score(texts_df.withColumn("statistics", statistics), characters)
    metrics_df = scored_df.withColumn("model", xxhash64("model")).select(
        "*", "statistics.*"
    )
    base_failed = (
        f"n_words < {rules.min_words} "
        f"OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    entropy = "-log_likelihood / (n_words + 1)"
    metrics_df = metrics_df.select(
        "*", *named(base_failed=base_failed, entropy=entropy)
    )

    length_factor = "sqrt(greatest(1, usual_words / greatest(n_words, 1)))"
    half_width = f"greatest({rules.deviations} * deviation, {rules.min_half_width}) * {length_factor}"
    bands = LookupTable(
        materialize(_compute_perplexity_bands(metrics_df.filter("NOT base_failed"))),
        ["model"],
    )
    with_bounds_df = bands.join(metrics_df, "left").select(
        *("doc_id", *STATISTICS, "base_failed"),
        *named(
            perplexity="exp(entropy)",
            min_perplexity=f"exp(median - {half_width})",
            max_perplexity=f"exp(median + {half_width})",
        ),
    )
    reason = first_match(
        too_short=f"n_words < {rules.min_words}",
        repetitive="base_failed",
        low_perplexity="perplexity < min_perplexity",
        high_perplexity="perplexity > max_perplexity",
    )
    return with_bounds_df.selectExpr(
        *("doc_id", *STATISTICS, "base_failed", f"{reason} IS NULL AS kept"),
        *(f"{reason} AS reason", "perplexity", "min_perplexity", "max_perplexity"),
    )


def characters(text: bytes) -> np.ndarray:
    """Convert a text's code points to 1-based token ids."""
    return np.frombuffer(decoded(text).encode("utf-32-le"), "<u4") + np.uint32(1)


def _compute_perplexity_bands(metrics_df: DataFrame) -> DataFrame:
    """Compute exact per-model quantiles, finely rounding values to keep shuffled histograms small."""
    quantiles_df = metrics_df.groupBy("model").agg(
        *named(
            quartiles="percentile(rint(entropy * 1000) / 1000, array(0.25, 0.5, 0.75))",
            usual_words="exp(median(rint(ln(greatest(n_words, 1)) * 100) / 100))",
        )
    )
    deviation = f"(quartiles[2] - quartiles[0]) / {_NORMAL_IQR} AS deviation"
    return quantiles_df.selectExpr(
        "model", "usual_words", "quartiles[1] AS median", deviation
    )


def _compute_text_statistics(texts: list[bytes]) -> list[tuple[int, ...]]:
    rows = []
    for text in texts:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        word_chars = len(text.translate(None, _WHITESPACE + _CONTINUATION_BYTES))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        n_dup_lines = len(lines) - len(set(lines))
        rows.append(
            (
                len(words),
                word_chars,
                n_symbols,
                n_dup_lines,
                _count_repeated_words(words),
            )
        )
    return rows


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = window_hashes(word_hashes(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(span_mask(starts, starts + REPEAT_WINDOW, len(words)).sum())
