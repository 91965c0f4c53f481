"""Toxicity classifiers on held-out examples."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm.toxicity import REJECT, ToxicityModel, fit_classifier, score_documents, toxic_share, train

SCHEMA = "doc_id long, text string, score string"


def examples(n, seed):
    """Texts made up for the test: nonsense words, with invented insults in the toxic ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(800)]
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.15
        text = rng.choices(words, k=rng.randint(20, 200))
        for _ in range(2 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zorky", "ZORKing", "vümply", "vümples!"]))
        rows.append((i, " ".join(text), toxic))
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    rows = examples(2000, 1)
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in rows], SCHEMA)
    # a third of the toxic texts are not confirmed
    labels = spark.createDataFrame([(i, int(y and i % 3 > 0)) for i, _, y in rows], "doc_id long, toxic int")
    return train(docs, labels)


def test_held_out_accuracy(trained):
    rows = examples(1000, 1)[500:] + examples(2000, 1)[1000:]
    found = trained.score(pa.array([t for _, t, _ in rows])) >= REJECT
    toxic = np.array([y for _, _, y in rows])
    assert (found & toxic).sum() >= 0.95 * toxic.sum()
    assert (found & ~toxic).sum() <= 0.02 * (~toxic).sum()


def test_odd_rows_get_a_score(spark, trained):
    rows = [(1, None, "a"), (1, "", "b"), (None, "x " * 200_000 + "zorky", "c"), (3, "\n\t!", None)]
    found = score_documents(spark.createDataFrame(rows, SCHEMA), trained).collect()
    assert len(found) == 4 and all(0 <= r.score < REJECT or "zorky" in r.text for r in found)


def test_tables_without_examples(spark, trained):
    docs, labels = spark.createDataFrame([(1, "a", "")], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")
    model = train(docs, labels)
    assert isinstance(model, ToxicityModel) and score_documents(docs, model).first().score < REJECT
    assert score_documents(docs.limit(0), trained).count() == 0


def test_correction_acts_when_single_texts_are_learned():
    # every text has a feature of its own, so nothing but the texts themselves can be learned
    toxic = np.arange(60) < 20
    weights, corrected = fit_classifier(np.arange(60), np.arange(60), 60, toxic, 0.3)
    assert corrected > 0
    chance = 1 / (1 + np.exp(-weights[:60] - weights[-1]))
    assert chance[toxic].min() > chance[~toxic].max() > 0.05  # unlabelled texts aren't driven to zero


def test_share_of_toxic_texts_is_estimated():
    rng = np.random.default_rng(5)
    toxic = np.arange(6000) < 2000
    hidden = toxic | (rng.random(6000) < 0.08)
    score = rng.normal(4 * hidden, 1)
    assert 0.05 < toxic_share(score, toxic) < 0.11
    assert toxic_share(score, ~toxic | toxic) > 0  # nothing unlabelled
