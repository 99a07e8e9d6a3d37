"""Spans of personal data against plain searches with the defining patterns."""

from __future__ import annotations

import random
import re

from fiscalflow.llm.personal_data import BASE, KINDS, find_personal_data, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        total = sum(d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return True


def expected(text: str) -> list[tuple]:
    spans = [(m.start(), list(KINDS).index(kind), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
    return sorted(spans)


def test_base_spans_equal_plain_searches():
    rng = random.Random(7)
    # Made-up snippets, glued together at random so that spans touch and overlap.
    bits = ["jo.doe@mail.example.org", "@", "a@b", "a@b.c@d.e", "10.0.0.1", "999.1.2.3", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+44 20", "++", ".", "..", "-", " ", "é", "ß1", "0", "79927398713000", "x", "%", "+", "(", "1-2 3"]
    for _ in range(20000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(1, 12)))
        assert [s for s in find_personal_data(text) if s[1] < BASE] == expected(text), text


def test_further_kinds():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, iban GB82 WEST 1234 5698 7654 33 and ssh://root:pw@host/x http://host/a@b"  # a published sample number
    assert [(KINDS[k], text[a:b]) for a, k, b in find_personal_data(text) if k >= BASE] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("login_url", "ssh://root:pw@host/x")]


def test_every_row_is_reported(docs, rows, no_docs):
    out = personal_data(docs).collect()
    assert len(out) == len(rows)
    assert personal_data(no_docs).count() == 0


def test_long_runs_of_zeros_in_an_address():
    text = "0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".1.2.3"
    assert [(s, k, e) for s, k, e in find_personal_data(text) if k == 1] == [(0, 1, 5007)]
