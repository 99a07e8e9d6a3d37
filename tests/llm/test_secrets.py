"""The forest tells made-up keys from order numbers and long words."""

from __future__ import annotations

import random

from fiscalflow.llm.secrets import candidates, scan_secrets


def test_false_alarms_are_sorted_out(spark, no_docs):
    rng = random.Random(4)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))  # made up, opens nothing
    rows, marks = [], []
    for i in range(600):
        if i % 2:
            secret = key()
            text = f"some words here token {secret} and more"
        else:
            secret = "order" + "-" + str(rng.randrange(10**9, 10**10))
            text = f"your order {secret} was sent today"
        rows.append((i, text))
        marks.append((secret, i % 2))
    docs = spark.createDataFrame([*rows, (700, None), (701, ""), (None, f"token {key()}")], "doc_id bigint, text string").selectExpr("*", "1 as at", "'x' as candidate")
    findings = spark.createDataFrame(marks[:300], "candidate string, secret int")
    found = {r["id"]: r for r in scan_secrets(docs, findings).collect()}
    assert len(found) == 601 and found[None]["secret"]
    assert sum(found[i]["secret"] == bool(i % 2) for i in range(300, 600)) >= 297
    assert {r["score"] for r in scan_secrets(docs, findings.limit(0)).collect()} == {0.5}
    assert scan_secrets(no_docs, findings).count() == 0


def test_every_secret_of_a_word_is_a_candidate(spark):
    # Made-up keys that open nothing.
    words = ['{"token":"aaaa1111bbbb2222","other":"cccc3333dddd4444"}', "https://example.org/some/long/path?key=eeee5555ffff6666&sign=QwErTyUiOpAsDfGh"]
    docs = spark.createDataFrame([(1, "see " + " ".join(words))], "doc_id bigint, text string")
    found = {(r["at"], r["part"]): (r["candidate"], r["cues"][2]) for r in candidates(docs).collect()}
    assert found == {
        (1, 0): ("aaaa1111bbbb2222", "^token"),
        (1, 1): ("cccc3333dddd4444", "^other"),
        (2, 0): ("org/some/long/path", "^https"),
        (2, 1): ("eeee5555ffff6666", "^key"),
        (2, 2): ("QwErTyUiOpAsDfGh", "^sign"),
    }
    assert scan_secrets(docs, spark.createDataFrame([], "candidate string, secret int")).count() == 5
