"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import re

from fiscalflow.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(rows, items) -> set:
    out = set()
    for doc, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            want = words(passage)
            size = min(10, len(want))
            for start in range(len(want) - size + 1 if want else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == want[start : start + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        if hit:
            out.add((doc, len(hit), tuple(sorted(found))))
    return out


def test_equals_a_plain_search(spark, docs, rows):
    texts = [t for _, t, *_ in rows if t and len(words(t)) > 30]
    items = [(i, " ".join(words(t)[5 : 5 + n])) for i, (t, n) in enumerate(zip(texts, [10, 12, 25, 9, 4, 1, 2, 30, 60, 11, 18, 5] * 2))]
    items += [(100, None), (101, ""), (102, "nothing of this is anywhere in the made up corpus at all"), (103, "a b c d e f g h i j a b"), items[2], (11, texts[20][:200])]
    got = contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["id"], r["n_hit"], tuple(r["items"])) for r in got} == expected(rows, items)
    assert len(got) > 10


def test_clean_documents_stay(spark, docs, rows, no_docs):
    items = spark.createDataFrame([(1, rows[0][1])], "item_id bigint, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - len([r for r in rows if r[0] in {x[0] for x in expected(rows, [(1, rows[0][1])])}])
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert drop_contaminated(no_docs, items).count() == 0
