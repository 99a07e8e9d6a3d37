"""Token alignment against a plain walk over every byte offset."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from fiscalflow.llm import token_alignment
from fiscalflow.llm.token_alignment import token_alignment as align_tokens


def plain_alignment(texts):
    """The same figures from offsets of whole texts, without windows; tokens come from the slower encoder."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{token_alignment.BYTE_BPE}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_BPE}")
    symbols = token_alignment.byte_symbols()

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def spans(ids, pieces):
        at, out = 0, []
        for i, p in zip(ids, pieces):
            out.append((i, at, at + len(p)))
            at += len(p)
        return out

    rows, linked = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if b"".join(pieces[0]) != whole or b"".join(pieces[1]) != whole:
            rows.append((0, 0, 0, [], ""))
            continue
        left, right = spans(a, pieces[0]), spans(b, pieces[1])
        links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        cuts = sorted({e for _, _, e in left} & {e for _, _, e in right})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, _ in side if low <= s < high) for side in (left, right)))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        linked.update(set(links))
    best = defaultdict(int)
    for (i, _), n in linked.items():
        best[i] = max(best[i], n)
    return [(a, b, g, len(k), sum(linked[p] == best[p[0]] for p in k), sum(linked[p] for p in k), h) for a, b, g, k, h in rows]


ODD = ["<|endoftext|> <s> x", "a▁b", "  two  spaces ", "tab\tand\r\nline", "\x00", "日本語 テスト", "naïve café's 12345", "🙂🙂 ok", "a" * 300]


def test_equals_plain_alignment(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 10)
    more = spark.createDataFrame([(10_000 + i, t, "en", "s", 0, "", "") for i, t in enumerate(ODD)], docs.schema)
    out = align_tokens(docs.union(more)).collect()
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    texts = [r[1] for r in rows] + ODD
    ids = [r[0] for r in rows] + [10_000 + i for i in range(len(ODD))]
    expected = Counter(zip(ids, plain_alignment(texts)))
    assert Counter((r["id"], tuple(r[c] for c in columns)) for r in out) == expected
    assert expected[10_001, (0, 0, 0, 0, 0, 0, "")] == 1


def test_forgets_old_windows_and_aligns_long_texts():
    folder = os.environ["TOKENIZER_DIR"]
    small = token_alignment.Aligner(token_alignment.ByteTokenizer(f"{folder}/{token_alignment.BYTE_BPE}"), token_alignment.PieceTokenizer(f"{folder}/{token_alignment.PIECE_BPE}"), windows=4)
    text = "one two three four five six seven eight one two three"
    first, second = small.align([text, "", text])[::2]
    assert first.groups == second.groups == small.align([text])[0].groups and len(small) <= 4
    assert small.align([" " * 1_000_000 + "end"])[0].n_a > 900_000


def test_empty_table(spark, no_docs):
    assert align_tokens(no_docs).count() == 0
