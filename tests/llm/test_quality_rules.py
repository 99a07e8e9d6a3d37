"""Quality signals against plain Python, and the guarantee of the cutoffs."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from fiscalflow.llm.quality_rules import binomial_tail, certified_cutoffs, keep_good_documents, quality_verdicts, text_signals

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def signals(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), failed


def test_signals_equal_plain_python(spark, docs, rows):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    got = quality_verdicts(docs, labels).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == len(rows)
    assert {tuple(r)[:-1] for r in got} == {(doc, *signals(text)) for doc, text, *_ in rows}
    assert all(r["kept"] == (not r["base_failed"]) for r in got)


def test_binomial_tail_is_exact(spark):
    cases = [(50, 0, 0.1), (50, 3, 0.1), (400, 11, 0.05), (3000, 2, 0.01), (10, 9, 0.5)]
    for n, k, p in cases:
        got = spark.range(1).select(binomial_tail(F.lit(n).cast("long"), F.lit(k).cast("long"), p)).first()[0]
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert abs(got - (1.0 if k >= n * p else exact)) < 1e-9


def test_cutoffs_reject_bad_documents_and_keep_good_ones(spark):
    plain = [(i, " ".join(f"word{(i * 31 + k * k) % 977}" for k in range(20)), "en") for i in range(3000)]
    noisy = [(10_000 + i, " ".join(f"w{(i * 7 + k * k) % 977}###" for k in range(20)), "en") for i in range(50)]
    rare = [(20_000 + i, " ".join(f"w{(i * 7 + k * k) % 977}###" for k in range(20)), "xx") for i in range(20)]
    docs = spark.createDataFrame(plain + noisy + rare, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, *_ in plain] + [(i, 0) for i, *_ in noisy], "doc_id bigint, quality int")
    kept = {r[0] for r in keep_good_documents(docs, labels).select("doc_id").collect()}
    # A stratum without labels proves nothing, so only the base rule applies there.
    assert kept == {i for i, *_ in plain + rare}


def test_a_few_hundred_good_documents_prove_a_cutoff(spark):
    made = [(1000 * s + i, " ".join(f"word{(i * 31 + k * k) % 977}" + "#" * (i >= 230) for k in range(20)), lang) for s, lang in enumerate(["aa", "bb", "cc", "dd"]) for i in range(240)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 1000 < 230)) for i, *_ in made], "doc_id bigint, quality int")
    assert {r[0] for r in keep_good_documents(docs, labels).select("doc_id").collect()} == {i for i, *_ in made if i % 1000 < 230}


def test_a_rule_that_good_documents_break_does_not_end_the_others(spark):
    # Every good document is full of symbols; none is in capitals.
    made = [(i, " ".join(f"word{(i * 31 + k * k) % 977}##" for k in range(20)), "en") for i in range(1000)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    labels = docs.selectExpr("doc_id", "1 as quality")
    cutoffs = certified_cutoffs(text_signals(docs), labels).first()
    assert (cutoffs["n_good"], cutoffs["max_symbol_rate"], cutoffs["max_capital_rate"]) == (1000, None, 0.15)


def test_rows_keep_their_columns(spark, docs, no_docs):
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id bigint, quality int")
    assert keep_good_documents(docs, labels).columns == docs.columns
    assert keep_good_documents(no_docs, labels).count() == 0
