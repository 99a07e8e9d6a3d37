"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from fiscalflow.llm import lexical_search
from fiscalflow.llm.lexical_search import BallTree, Best, search, search_block

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for (doc, c), n in zip(counted, sizes):
            score = 0
            for t in plain_terms(text):
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_equals_scoring_everything(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 3000)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 60)
    rng = random.Random(2)
    words = [w for r in rows for w in (r[1] or "").split()]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 30)))) for i in range(12)]
    items += [(3, "another text é É one"), (None, "one two words"), (50, None), (51, ""), (52, "?!"), (53, "absentword"), items[0], (54, "a a a b")]
    table = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "1 as id", "2 as score")
    for k in (1, 5, 200):
        found = Counter((r["item"], r["rank"], r["id"], r["score"]) for r in search(docs, table, k).collect())
        assert found == Counter(plain_search([(r[0], r[1]) for r in rows], items, k))


def test_skips_balls_that_cannot_win():
    rng = np.random.default_rng(5)
    groups = rng.integers(0, 1000, (30, 40)) * (rng.random((30, 40)) < 0.1)
    values = np.repeat(groups, 200, axis=0).astype(np.int64)
    weights = rng.integers(1, 50, 40)
    queries = [(np.flatnonzero(g), np.ones((g > 0).sum(), np.int64)) for g in groups if g.any()]
    best = Best(len(queries), 5)
    scored = search_block(list(range(len(values))), values, np.arange(40), queries, weights, best)
    assert scored < 0.5 * len(values) * len(queries)
    for q, (used, times) in enumerate(queries):
        scores = values[:, used] @ (times * weights[used])
        assert [(-s, i) for s, _, i in best.found[q]] == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(len(scores)), -scores))[:5] if scores[i]]


def test_bounds_hold():
    rng = np.random.default_rng(6)
    points, queries = rng.random((500, 30)) * 1e6, rng.random((20, 30))
    tree = BallTree(points, 16)
    bounds, products = tree.bounds(queries), points @ queries.T
    for node, (low, high) in enumerate(zip(tree.low, tree.high)):
        assert (products[tree.order[low:high]].max(axis=0) <= bounds[node]).all()


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert search(no_docs, items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
