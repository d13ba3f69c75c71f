"""Test Kneser-Ney models stored as hash arrays against a recursive reference implementation."""

from collections import Counter, defaultdict
from math import log
from random import Random

import pytest

from tests.llm.support import prose
from tests.support import assert_same_rows, create_df
from tickloom.llm import kneser_ney
from tickloom.llm.quality import characters

ORDER, ALPHABET = 3, 300


def extract_ngrams(text):
    symbols = [0] * (ORDER - 1) + [ord(c) + 1 for c in text or ""] + [0] * (ORDER - 1)
    return [tuple(symbols[i : i + ORDER]) for i in range(len(symbols) - ORDER + 1)]


def build_reference_model(texts):
    counts_by_order = {
        ORDER: Counter(ngram for text in texts for ngram in extract_ngrams(text))
    }
    for order in range(ORDER - 1, 0, -1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )
    discounts = {}
    counts_by_context = defaultdict(dict)
    for order, counts in counts_by_order.items():
        n = Counter(counts.values())
        for k in (1, 2, 3):
            is_defined = n[k] and n[1] + n[2]
            discount = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if is_defined
                else 0
            )
            discounts[order, k] = discount if 0 < discount < k else k / 2
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET
        if not (symbol_counts := counts_by_context.get(ngram[:-1])):
            return probability(ngram[1:])
        symbol_discounts = {
            symbol: discounts[len(ngram), min(count, 3)]
            for symbol, count in symbol_counts.items()
        }
        discounted_count = symbol_counts.get(ngram[-1], 0) - symbol_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(symbol_discounts.values()) * probability(ngram[1:])
        ) / sum(symbol_counts.values())

    return probability


@pytest.fixture(scope="module")
def training():
    rng = Random(4)
    rows = [(model_name, prose(rng, 40)) for model_name in ["a", "a", "a", None]]
    return [*rows, ("tiny", "x"), ("a", None)]


@pytest.fixture(scope="module")
def models(spark, training):
    training_df = create_df(spark, "model string, text string", training).repartition(2)
    counts = kneser_ney.adjusted_counts(
        kneser_ney.count_ngrams(training_df, characters, ORDER)
    )
    return kneser_ney.estimate(counts, ORDER, 1 / ALPHABET)


def test_reference_probabilities_sum_to_one(training):
    probability = build_reference_model([text for _, text in training])
    for context in (0, 0), (ord("k") + 1, ord("a") + 1), (7, 7):
        assert sum(
            probability((*context, s)) for s in range(ALPHABET)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "broadcast_grams", [1 << 20, 100, 0], ids=["all", "frequent", "none"]
)
def test_log_likelihoods_match_reference(
    spark, monkeypatch, training, models, broadcast_grams
):
    monkeypatch.setattr(kneser_ney, "BROADCAST_GRAMS", broadcast_grams)
    eval_rows = [
        *training,
        training[0],
        ("a", "unseen ÿ"),
        (None, ""),
        ("tiny", "xx kalo"),
    ]
    expected = []
    for model_name, text in eval_rows:
        probability = build_reference_model(
            [train_text for model, train_text in training if model == model_name]
        )
        expected.append(
            (
                model_name,
                text,
                sum(log(probability(ngram)) for ngram in extract_ngrams(text)),
            )
        )
    eval_df = create_df(
        spark, "model string, text string", [*eval_rows, ("unknown", "x")]
    )
    scored_df = models.score(eval_df.selectExpr("*", "text AS asked"), characters)
    assert_same_rows(scored_df, [*expected, ("unknown", "x", 0.0)])
