"""Held-out accuracy of the toxicity model on made-up documents."""

from __future__ import annotations

import random

from fiscalflow.llm.toxicity import score_toxicity, train_toxicity


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(500)]
    rude = ["zonk", "zonker", "blarg", "wuzz"]  # invented insults
    made = []
    for i in range(1500):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 120))]
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(rude))
        made.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in made] + [(None, None), (5000, "")], "doc_id bigint, text string").selectExpr("*", "1 as score", "'x' as id")
    labels = spark.createDataFrame([(i, y) for i, _, y in made if i < 1000] + [(1, None)], "doc_id bigint, toxic int")
    weights = train_toxicity(docs, labels)
    assert 0 < (weights != 0).sum() < 5000
    scores = {r["id"]: r["score"] for r in score_toxicity(docs, weights).collect()}
    assert len(scores) == 1502 and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.7, y) for i, _, y in made if i >= 1000]
    assert sum(hit for hit, y in held if y) / sum(y for _, y in held) > 0.9
    assert sum(hit for hit, y in held if not y) <= 4
    assert scores[None] == scores[5000] < 0.7


def test_without_labels_or_documents(spark, docs, rows, no_docs):
    weights = train_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert not weights.any()
    assert score_toxicity(docs, weights).count() == len(rows)
    assert score_toxicity(no_docs, weights).count() == 0
