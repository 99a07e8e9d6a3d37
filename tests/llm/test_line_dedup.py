"""Line dedup against a plain loop over all lines."""

from __future__ import annotations

from collections import defaultdict

from fiscalflow.llm.line_dedup import drop_repeated_lines, without_repeated_lines

SPACE = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows) -> set:
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = set()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        out.add((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_equals_a_plain_loop(docs, rows):
    for batches in (1, 5):
        got = drop_repeated_lines(docs, batches=batches).select("row.doc_id", "kept_text", "n_lines", "n_dropped").collect()
        assert len(got) == len(rows)
        assert {tuple(r) for r in got} == expected(rows)
    assert sum(r[3] for r in expected(rows)) > 20


def test_null_id_comes_last(spark):
    made = spark.createDataFrame([(None, "a line held twice"), (7, "A LINE held twice ")], "doc_id bigint, text string")
    got = {r[0]: r[1] for r in drop_repeated_lines(made).select("row.doc_id", "n_dropped").collect()}
    assert got == {None: 1, 7: 0}


def test_empty_table(no_docs):
    assert drop_repeated_lines(no_docs).count() == 0


def test_documents_keep_their_columns(docs, rows):
    out = without_repeated_lines(docs)
    assert out.schema.names == docs.columns
    texts = {doc: text for doc, text, *_ in expected(rows)}
    for r in out.collect():
        assert (r["text"] or "") == texts[r["doc_id"]] and r["n_chars"] == len(texts[r["doc_id"]]) and r["row"] == "clash"
