"""Toxicity scores on made-up documents: held-out accuracy, the label model's estimates, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from cohortkit.llm import toxicity
from cohortkit.llm.language import held_out

# Invented words stand in for insults.
INSULTS = ["grobnik", "zlurpig", "vexwort", "morkhead"]


def corpus(rng, n=1500):
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.2)
        text = rng.choices(words, k=rng.randint(5, 80))
        for _ in range(toxic * rng.randint(1, 3)):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", "s", "ery", "!"]))
        rows.append((i, " ".join(text), toxic, 0.5))
    return rows


def test_held_out_documents_get_their_label(spark):
    rows = corpus(random.Random(2))
    odd = [(5000, None, 1, 0.1), (5001, "", 0, 0.1), (5002, "grobnik " * 300_000, 1, 0.1), (5002, "grobnik " * 300_000, 1, 0.1)]
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows + odd], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1, y) for i, _, y, _ in rows] + [(0, 1, None)], "doc_id long, quality int, toxic int")
    got = toxicity.toxic_documents(docs, labels).collect()
    truth = {i: y for i, _, y, _ in rows}
    tested = [r for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(got) == len(rows) + 4 and len(tested) > 400
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in tested]) > 0.98
    by_id = {r["doc_id"]: r["score"] for r in got}
    assert by_id[5000] == by_id[5001] < 0.5 and by_id[5002] > 0.7
    assert docs.where(held_out()).count() == sum(r["held_out"] for r in got)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "grobnik")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.toxic_documents(docs, none).where("score < 1e-9").collect()] != []
    assert toxicity.toxic_documents(docs.limit(0), none).count() == 0


def test_label_model_finds_accuracies_and_dependence():
    rng = np.random.default_rng(4)
    truth = rng.random(20_000) < 0.3
    speaks = np.array([[0.05, 0.8], [0.1, 0.6], [0.3, 0.3]])
    votes = (rng.random((len(truth), 3)) < speaks[:, truth.astype(int)].T).astype(float)
    votes = np.column_stack([votes, np.where(rng.random(len(truth)) < 0.95, votes[:, 1], 1 - votes[:, 1])])
    labels = np.where(rng.random(len(truth)) < 0.02, ~truth, truth).astype(int)
    model, posterior = toxicity.LabelModel.fit(votes, labels, np.ones(len(truth)))
    assert abs(model.share - 0.3) < 0.02 and np.mean((posterior > 0.5) == truth) > 0.98
    assert model.parent[3] == 1 or model.parent[1] == 3
    assert np.allclose(model.speaks[0, :, 0], speaks[0], atol=0.03)
