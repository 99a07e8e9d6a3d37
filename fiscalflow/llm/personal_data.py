"""Finds personal data by expanding anchors.

One Aho-Corasick pass over a text finds the places where personal data can be:
at-signs, plus signs, digits, URL schemes and account cues. A small parser per
kind then widens each anchor to the full span and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spans are listed by start, then in this order. The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "iban", "login_url")
BASE = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[\x20:]*([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[^\s/]+[^\s]*")


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for cue in "0123456789":
        words.add_word(cue, ("digit", 1))
    words.add_word("@", ("at", 1))
    words.add_word("+", ("plus", 1))
    for cue in ("http://", "https://", "ftp://", "ssh://"):
        words.add_word(cue, ("scheme", len(cue)))
    for cue in ("IBAN", "iban", "Iban"):
        words.add_word(cue, ("account", len(cue)))
    words.make_automaton()
    return words


_ANCHORS = _automaton()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether the check digits of an account number are right."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every span, sorted; positions are code points and ends are exclusive.

    Spans of one kind do not overlap. What matches a kind's form but fails
    its validation is passed over as a whole.
    """
    if not text:
        return []
    spans = []
    done = [0] * len(KINDS)  # up to where each kind has consumed the text

    def take(kind: int, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((start, kind, end))

    for last, (anchor, length) in _ANCHORS.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done[1] and text[at + 1 : at + 2] == ".":
                start = at
                while start > done[1] and text[start - 1] in "0123456789":
                    start -= 1
                if m := _IP.match(text, start):
                    take(1, start, m.end(), all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.groups()))
            if at >= done[2] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take(2, at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif anchor == "at":
            start = at
            while start > done[0] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take(0, start, m.end(), True)
        elif anchor == "plus":
            if at >= done[3] and (m := _PHONE.match(text, at)):
                take(3, at, m.end(), 10 <= sum(c in "0123456789" for c in m[0]) <= 15)
        elif anchor == "account":
            if last + 1 >= done[4] and (m := _IBAN.match(text, last + 1)):
                take(4, m.start(1), m.end(1), iban_valid(m[1]))
        elif at >= done[5] and (m := _LOGIN.match(text, last + 1)):
            take(5, at, m.end(), True)
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_personal_data(t.as_py()) for t in batch.column("text")]
        counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64()) for kind in range(BASE)]
        base = [hashlib.sha256(_listed([s for s in spans if s[1] < BASE]).encode()).hexdigest() for spans in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *counts, pa.array(base, pa.string()), pa.array([_listed(s) for s in found], pa.string())],
            names=["id", *[f"n_{k}" for k in KINDS[:BASE]], "base_sha256", "spans"],
        )


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per base kind and all spans for every row of ``docs``.

    Null and empty texts have none. Repeated rows are each reported, and other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_report, f"id {kind}, {', '.join(f'n_{k} bigint' for k in KINDS[:BASE])}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
