"""Fitted reading rates reach the target shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fiscalflow.llm.mixing import domain_shares, fitted_rate, mix_documents, with_rates


def test_expected_tokens_match_the_targets(spark):
    made = [(i, " ".join([("sea" if i % 4 else "hill") + str((i + k) % 5) for k in range(5 + i % 7)])) for i in range(400)]
    docs = spark.createDataFrame([*made, (None, None), (9999, "")], "doc_id bigint, text string").selectExpr("*", "'x' as shares", "1 as rate")
    labels = spark.createDataFrame([(i, "sea" if i % 4 else "hill") for i in range(200)], "doc_id bigint, domain string")
    out = mix_documents(docs, labels, {"sea": 0.5, "hill": 0.5}).cache()
    assert out.count() == 402 and out.filter("rate < 0").count() == 0
    sea, hill, total = out.selectExpr("sum(n_tokens * rate * shares.sea)", "sum(n_tokens * rate * shares.hill)", "sum(n_tokens)").first()
    assert abs(sea / total - 0.5) < 0.01 and abs(hill / total - 0.5) < 0.01


def test_without_labels_everything_is_read_alike(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id bigint, domain string")
    rates = {r[0] for r in mix_documents(docs, labels, {"a": 1.0}).select("rate").collect()}
    assert rates == {1.0}
    assert mix_documents(no_docs, labels, {"a": 0.5, "b": 0.5}).count() == 0


def test_rates_join_back_onto_whole_rows(spark, docs, rows):
    labels = spark.createDataFrame([(0, "a"), (3, "b"), (6, "a")], "doc_id bigint, domain string")
    out = with_rates(docs, labels, {"a": 0.5, "b": 0.5})
    assert out.columns == [*docs.columns, "rate"]
    assert out.count() == len(rows) and out.filter("rate is null").count() == 0


def test_overlapping_domains_reach_targets_that_need_rates_of_zero(spark):
    made = [(1 + i % 50, [p, 0.2 * (1 - p), 0.8 * (1 - p)]) for i in range(600) for p in [(i * 37 % 101) / 100]]
    weights = spark.createDataFrame(made, "n_tokens bigint, shares array<double>")
    out = weights.withColumn("rate", fitted_rate(weights, [0.8, 0.04, 0.16]))
    assert out.filter("rate = 0").count() > 0
    *have, total = out.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col("shares")[k]) for k in range(3)], F.sum("n_tokens")).first()
    assert [h / total for h in have] == pytest.approx([0.8, 0.04, 0.16], abs=0.003)


def test_a_domain_that_no_document_has_leaves_the_rates_bounded(spark):
    weights = spark.createDataFrame([(10, [1.0, 0.0]), (30, [1.0, 0.0])], "n_tokens bigint, shares array<double>")
    rates = [r[0] for r in weights.select(fitted_rate(weights, [0.9, 0.1])).collect()]
    assert rates == pytest.approx([0.9, 0.9], abs=0.01)


def test_words_of_different_domains_are_told_apart(spark):
    # These two words share a hash bucket if there are only 2**14 of them.
    docs = spark.createDataFrame([(i, "sea18" if i % 2 else "sea73") for i in range(100)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 2 = 1, 'a', 'b') as domain")
    shares = {r["id"]: r["shares"] for r in domain_shares(docs, labels, ["a", "b"]).collect()}
    assert all(shares[i][0 if i % 2 else 1] > 0.9 for i in range(100))
