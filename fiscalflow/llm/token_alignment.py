"""Aligns the tokens of two tokenizers on the same texts and counts which token pairs meet.

Both tokenizers encode the whole text. Where a token of each ends at the same
byte and the next ones both start with a space, the text is cut into short
windows of token IDs. Most windows are words seen before, so each worker
remembers how a window aligns and only works out new ones.
"""

from __future__ import annotations

import functools
import gc
import hashlib
import itertools
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fiscalflow.session import stored

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How a byte-level BPE splits a text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder overflows its stack on a run of about a million spaces, so longer texts take the slower one.
FAST_CHARS = 500_000

# Distinct token pairs up to this number (about 40 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

PROFILE = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<struct<a:int,b:int,times:int>>"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE read from a ``tokenizers`` file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items()}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        return self.fast.encode_ordinary(text) if len(text) < FAST_CHARS else self.slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A ``sentencepiece`` model with byte fallback; it puts a space before the text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class Window(NamedTuple):
    """How one window aligns: its groups as text, their number, and the (a, b) pairs of overlapping tokens."""

    groups: str
    n_groups: int
    links: list[int]


class Alignment(NamedTuple):
    """One text: its tokens and groups, every link as one number, and the groups as text."""

    n_a: int
    n_b: int
    n_groups: int
    links: np.ndarray
    groups: str


class Aligner(dict):
    """Alignments of the windows seen by this worker, by their two ID tuples; the oldest half goes when it is full."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer, windows: int = 300_000):
        super().__init__()
        self.first, self.second, self.windows = first, second, windows
        self.sizes = [np.array([len(p) for p in t.pieces], np.int64) for t in (first, second)]
        numbers = [str(i) for i in range(max(map(len, self.sizes)))]
        self.names = np.array([[n + mark for n in numbers] for mark in ",|;\n"], object)
        self.spaced = [np.array([p[:1] == b" " for p in t.pieces]) for t in (first, second)]

    def remember(self, key: tuple[tuple[int, ...], tuple[int, ...]], window: Window) -> None:
        if len(key[0]) + len(key[1]) <= 64:
            if len(self) >= self.windows:
                for old in list(self)[: self.windows // 2]:
                    del self[old]
            self[key] = window

    def work_out(self, ids: tuple[np.ndarray, np.ndarray], ends: tuple[np.ndarray, np.ndarray], which: tuple[np.ndarray, np.ndarray], last: np.ndarray) -> list[Window]:
        """Align new windows: ``which`` tokens of each side they have, in order, and the byte where each window ends.

        Tokens overlap in every stretch between two ends of either side; a
        group closes where both sides end.
        """
        (a, b), (end_a, end_b) = (i[w] for i, w in zip(ids, which)), (e[w] for e, w in zip(ends, which))
        either, both = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b)
        links = (a[np.searchsorted(end_a, either)] << 32 | b[np.searchsorted(end_b, either)]).tolist()
        link_stop, group_stop = np.searchsorted(either, last, side="right").tolist(), np.searchsorted(both, last, side="right").tolist()
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        # A comma inside a group, a bar between its sides, a semicolon after it, a line break after a window.
        mark_a = np.where(both[group_a] == end_a, 1, 0)
        mark_b = np.where(both[group_b] == end_b, 2, 0)
        mark_b[np.searchsorted(end_b, last)] = 3
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names = self.names[np.concatenate([mark_a, mark_b])[order], np.concatenate([a, b])[order]]
        texts = "".join(names.tolist()).split("\n")
        return [
            Window(text, high - low, links[start:stop])
            for text, low, high, start, stop in zip(texts, [0, *group_stop], group_stop, [0, *link_stop], link_stop)
        ]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Token IDs of both tokenizers; none where the text is empty or cannot be restored from them."""
        if not text:
            return [], []
        a, b, whole = self.first.encode(" " + text), self.second.encode(text), (" " + text).encode()
        # Byte-level tokens can only lose bytes, never change them, so their total length is enough.
        same = self.sizes[0][a].sum() == len(whole) and b"".join(map(self.second.pieces.__getitem__, b)) == whole
        return (a, b) if same else ([], [])

    def align(self, texts: list[str]) -> list[Alignment]:
        """Align several texts at once; a window that occurs in them more than once is looked up once."""
        tokens = [self.tokens(text) for text in texts]
        a, b = (list(itertools.chain.from_iterable(t[side] for t in tokens)) for side in (0, 1))
        if not a:
            return [Alignment(0, 0, 0, np.empty(0, np.int64), "") for _ in texts]
        at_a, at_b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.sizes[0][at_a]), np.cumsum(self.sizes[1][at_b])
        # Anchors: both last tokens end at the same byte, and the next ones start with a space, as every text does.
        last = np.flatnonzero(np.append(self.spaced[0][at_a[1:]], True))
        place = np.searchsorted(ends_b, ends_a[last])
        shared = (ends_b[place] == ends_a[last]) & np.append(self.spaced[1][at_b[1:]], True)[place]
        stop_a, stop_b = last[shared] + 1, place[shared] + 1
        start_a, start_b = np.append(0, stop_a[:-1]), np.append(0, stop_b[:-1])
        _, one, which = np.unique(fingerprints(at_a, start_a, 1) + fingerprints(at_b, start_b, 2), return_index=True, return_inverse=True)
        keys = [(tuple(a[i:k]), tuple(b[j:m])) for i, k, j, m in zip(*(x[one].tolist() for x in (start_a, stop_a, start_b, stop_b)))]
        windows = [self.get(key) for key in keys]
        new = np.array([i for i, window in enumerate(windows) if window is None], np.int64)
        if len(new):
            new = new[np.argsort(one[new])]
            where = one[new]
            fresh = self.work_out((at_a, at_b), (ends_a, ends_b), (ranges(start_a[where], stop_a[where]), ranges(start_b[where], stop_b[where])), ends_a[stop_a[where] - 1])
            for i, window in zip(new.tolist(), fresh):
                windows[i] = window
                self.remember(keys[i], window)
        # Every text gets the links and groups of its windows, in order.
        sizes = np.array([len(w.links) for w in windows])
        links = np.array(list(itertools.chain.from_iterable([w.links for w in windows])), np.int64)
        many = sizes[which]
        upto = np.cumsum(many)
        first = (np.cumsum(sizes) - sizes)[which]
        links = links[ranges(first, first + many)]
        groups = np.array([w.groups for w in windows], object)[which]
        n_groups = np.append(0, np.cumsum(np.array([w.n_groups for w in windows])[which]))
        upto = np.append(0, upto)
        out, low = [], 0
        for (x, y), high in zip(tokens, np.searchsorted(stop_a, np.cumsum([len(t[0]) for t in tokens]), side="right").tolist()):
            out.append(Alignment(len(x), len(y), int(n_groups[high] - n_groups[low]), links[upto[low] : upto[high]], ";".join(groups[low:high].tolist())))
            low = high
        return out


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its stop, one range after the other."""
    sizes = stops - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def fingerprints(ids: np.ndarray, starts: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each run of ``ids`` that begins at ``starts``."""
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    mixed = (ids + (place << 24) + (salt << 60)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), starts)


@functools.lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    return Aligner(ByteTokenizer(first), PieceTokenizer(second))


def aligned_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None, first: str = BYTE_BPE, second: str = PIECE_BPE) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups_sha256, pairs) for every row of ``docs``.

    ``folder`` holds the vocabulary files on every machine and defaults to the
    environment variable TOKENIZER_DIR. Groups are the smallest stretches that
    both tokenizers cut alike; links are the pairs of tokens that share a byte,
    and ``pairs`` says how often each occurs in the text. Null and empty texts,
    and texts that either tokenizer cannot restore, have no tokens. Repeated
    rows each count as a document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = folder or os.environ["TOKENIZER_DIR"]
        align = aligner(os.path.join(where, first), os.path.join(where, second)).align
        gc.disable()  # the remembered windows hold no cycles, and searching them for some takes longer than the work itself
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows, codes, times, offsets = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
                for text in align([(t.as_py() or b"").decode(errors="replace") for t in batch.column("text")]):
                    digest = hashlib.sha256(text.groups.encode()).hexdigest() if text.n_a else ""
                    rows.append((*text[:3], len(text.links), digest))
                    found, often = np.unique(text.links, return_counts=True)
                    codes.append(found)
                    times.append(often)
                    offsets.append(offsets[-1] + len(found))
                code = np.concatenate(codes)
                parts = [(code >> 32).astype(np.int32), (code & 0xFFFFFFFF).astype(np.int32), np.concatenate(times).astype(np.int32)]
                pairs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(p) for p in parts], names=["a", "b", "times"]))
                columns = [pa.array(c, pa.string() if k == 4 else pa.int64()) for k, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns, pairs], names=["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {PROFILE}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, docs, best): in how many documents each token pair is linked, and whether ``a`` is linked with nothing more often."""
    counts = aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("docs"))
    counts = stored(counts, "token-pairs")
    top = counts.groupBy(F.col("a").alias("top_a")).agg(F.max("docs").alias("top"))
    return counts.join(top, F.col("a") == F.col("top_a")).select("a", "b", "docs", (F.col("docs") == F.col("top")).alias("best"))


def token_alignment(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) for every row of ``docs``.

    ``count_sum`` adds up, over the links of a text, how many documents have
    the same pair; ``n_best`` counts the links whose pair is the most frequent
    one of its first token. An empty table gives an empty result.
    """
    aligned = stored(aligned_documents(docs, id_col, text_col, folder).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(pair_counts(aligned), "ranked-token-pairs")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.*").join(counts, ["a", "b"])
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return aligned.drop("pairs").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align on every document."""
    out = token_alignment(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
