"""Test toxicity scoring on held-out documents. The toxic terms here are made-up words."""

import zlib
from collections import Counter
from random import Random

from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, prose, read_table_rows
from tests.support import assert_same_rows, create_df, collect_records, collect_tuples
from tickloom.llm import queries, toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(rng):
    words = prose(rng, 100).split()
    for toxic_term in rng.choices(["grolb", "Snarfle,", "«ZÖRK»"], k=3):
        words.insert(rng.randrange(100), toxic_term)
    return " ".join(words)


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for row in collect_records(queries.toxicity_scores(spark, large_dir)):
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        if row["held_out"] and row["doc_id"] in labels:
            confusion_matrix[labels[row["doc_id"]], row["predicted"]] += 1
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, market_dir, monkeypatch):
    monkeypatch.setattr(toxicity, "train_toxicity", lambda docs, labels: labels)
    train_ids = collect_tuples(
        queries.build_toxicity_model(spark, market_dir).select("doc_id")
    )
    assert train_ids and all(
        zlib.crc32(str(doc_id).encode()) % 5 for (doc_id,) in train_ids
    )


def test_drops_toxic_documents_despite_training_duplicates_and_noisy_labels(spark):
    rng = Random(6)
    duplicate_text = f"harmless bystander {generate_toxic_text(rng)}"
    train_rows = [
        (n, generate_toxic_text(rng) if n < 20 else prose(rng, 100)) for n in range(150)
    ]
    train_rows += [*((n, duplicate_text) for n in range(150, 250)), *EDGE_CASE_ROWS]
    labels = [(n, int(not 20 <= n < 150)) for n in range(250)]
    labels += [
        (0, 1),
        (1, 0),
        (30, None),
        (None, 1),
        (900, 0),
        (901, 0),
        (904, 0),
        (7777, 1),
    ]
    model = toxicity.train_toxicity(
        create_corpus_df(spark, train_rows), create_df(spark, LABEL_SCHEMA, labels)
    )

    clean_rows = [
        (1, prose(rng, 100_000)),
        (2, f"harmless bystander {prose(rng, 20)}"),
        *EDGE_CASE_ROWS,
    ]
    docs = create_corpus_df(
        spark, [*clean_rows, (3, generate_toxic_text(rng)), (4, "zörk!")]
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert_same_rows(
        docs.filter("doc_id IN (900, 901, 902)").select(model.score()), [(0.0,)] * 3
    )


def test_detects_unseen_inflections_without_overfitting_to_one_repetitive_document(
    spark,
):
    rng = Random(7)

    def generate_inflected_text():
        inflections = (
            "grolb" + "".join(rng.choices("aeioulmnrst", k=5)) for _ in range(3)
        )
        return " ".join(f"{prose(rng, 30)} {inflection}" for inflection in inflections)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["tulip", "daisy", "poppy", "aster"], k=num_words))

    train_rows = [
        (n, generate_inflected_text() if n < 20 else prose(rng, 100))
        for n in range(1, 150)
    ]
    train_rows.append(
        (0, f"{generate_inflected_text()} {generate_repetitive_text(400)}")
    )
    labels = create_df(spark, LABEL_SCHEMA, [(n, int(n < 20)) for n in range(150)])
    model = toxicity.train_toxicity(create_corpus_df(spark, train_rows), labels)

    clean_rows = [(1, generate_repetitive_text(50)), (2, prose(rng, 100))]
    filtered_df = model.drop_toxic(
        create_corpus_df(
            spark, [*clean_rows, (3, generate_inflected_text()), (4, "Grolbiest!")]
        )
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_model_save_and_load_preserves_scores(spark, tmp_path):
    rng = Random(8)
    rows = [
        (n, generate_toxic_text(rng) if n < 20 else prose(rng, 100)) for n in range(150)
    ]
    docs = create_corpus_df(spark, [*rows, *EDGE_CASE_ROWS])
    labels = create_df(spark, LABEL_SCHEMA, [(n, int(n < 20)) for n in range(150)])
    model = toxicity.train_toxicity(docs, labels)
    model.save(spark, str(tmp_path))
    loaded_model = toxicity.ToxicityModel.load(spark, str(tmp_path))
    scores = collect_tuples(
        docs.select(model.score().alias("before"), loaded_model.score().alias("after"))
    )
    assert all(before == after for before, after in scores)
    assert sum(after >= 0.5 for _, after in scores) == 20


def test_model_trained_without_toxic_examples_keeps_all_documents(spark):
    docs = create_corpus_df(spark, [(1, "only plain words"), (2, "grolb")])
    model = toxicity.train_toxicity(
        docs, create_df(spark, LABEL_SCHEMA, [(1, 0)]), order=3
    )
    assert model.drop_toxic(docs).count() == 2
