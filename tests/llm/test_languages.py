"""Held-out accuracy of language identification on made-up languages."""

from __future__ import annotations

import random

from fiscalflow.llm.languages import identify_languages, train_languages


def test_held_out_accuracy(spark, no_docs):
    rng = random.Random(5)
    sounds = {"aa": "ba de ki lo mu".split(), "bb": "sch ung ein ßt ör".split(), "cc": "что это как не мы".split()}
    text = lambda lang: " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(4, 60)))
    made = [(i, lang, text(lang)) for i in range(600) for lang in [rng.choice(list(sounds))]]
    docs = spark.createDataFrame(made, "doc_id bigint, lang string, text string")
    model = train_languages(docs.filter("doc_id < 400"))
    odd = [(1000, None, None), (1001, None, ""), (1002, None, "12 !? \n"), (1003, None, "a"), (1004, None, "ы"), (None, None, "ba de ki")]
    every = docs.union(spark.createDataFrame(odd, docs.schema)).selectExpr("*", "0 as score", "'x' as id")
    found = {r["id"]: (r["lang_pred"], r["score"]) for r in identify_languages(every, model).collect()}
    held = [found[i][0] == lang for i, lang, _ in made if i >= 400]
    assert sum(held) / len(held) > 0.98
    assert all(0 <= s <= 1 for _, s in found.values())
    assert [found[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert found[1003][0] in sounds and found[1004][0] in sounds and found[None][0] == "aa"
    assert train_languages(no_docs) is None
    assert {r["lang_pred"] for r in identify_languages(docs, None).collect()} == {"und"}


def test_a_rare_language_is_learned(spark):
    made = [(i, "aa", "ba de ki lo mu") for i in range(3000)] + [(3000 + i, "bb", "sch ung ein ßt ör") for i in range(3)]
    docs = spark.createDataFrame(made, "doc_id bigint, lang string, text string")
    assert train_languages(docs, rows=100).languages == ["aa", "bb"]


def test_empty_texts_are_not_learned_from(spark):
    docs = spark.createDataFrame([(1, "aa", "ba de ki"), (2, "aa", ""), (3, "bb", "")], "doc_id bigint, lang string, text string")
    assert train_languages(docs).languages == ["aa"]
