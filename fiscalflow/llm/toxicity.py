"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is logistic regression trained with FTRL-proximal: every coordinate
has its own learning rate, and the L1 term keeps the weight of uninformative
n-grams at exactly zero, so what is left is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.texts import hashed_sample
from fiscalflow.session import stored

BITS = 20
STEM = 5
# ASCII letters lower-cased, digits kept, bytes of other scripts kept, the rest separates words.
_PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


class _WordHashes(dict):
    """Remembers the hashes of words seen by this worker, up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 2_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


class _StemHashes(_WordHashes):
    """The same for the beginnings of words, looked up by the whole word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 2_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word[:STEM] + b"*")
        return value


_HASHES, _STEMS = _WordHashes(), _StemHashes()


def word_features(text: bytes | None) -> np.ndarray:
    """Hashed words, word beginnings, word pairs, and pairs with one word skipped, repeats included.

    The beginning of a word stands for its inflected forms.
    """
    words = (text or b"").translate(_PLAIN).split()
    h = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    stems = np.fromiter(map(_STEMS.__getitem__, words), np.uint64, len(words))
    odd = np.uint64(0x9E3779B97F4A7C15)
    mixed = np.concatenate((h, stems, (h[:-1] * odd) ^ h[1:], (h[:-2] * odd + np.uint64(1)) ^ h[2:]))
    return ((mixed * odd) >> np.uint64(64 - BITS)).astype(np.int32)


class Ftrl:
    """State of one FTRL-proximal learner; coordinate 2**BITS is the intercept, which has no L1 term."""

    def __init__(self, z: np.ndarray | None = None, n: np.ndarray | None = None, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0):
        self.z = np.zeros((1 << BITS) + 1) if z is None else z.astype(float)
        self.n = np.zeros((1 << BITS) + 1) if n is None else n.astype(float)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        l1 = np.full(len(z), self.l1)
        l1[-1] = 0.0
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0.0) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, label: int, toxic_weight: float = 3.0) -> None:
        """One step on a document's distinct ``features``; toxic documents are rarer and count ``toxic_weight`` times."""
        at = np.append(np.unique(features), 1 << BITS)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        g *= toxic_weight if label else 1.0
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def _shard_pass(z: np.ndarray, n: np.ndarray, seed: int) -> Callable[[pa.Table], pa.Table]:
    """One pass over a shard's documents in a shuffled order, continuing from the state (z, n)."""

    def learn(table: pa.Table) -> pa.Table:
        learner = Ftrl(z, n)
        table = table.sort_by("id")
        texts, labels = table.column("text"), table.column("label")
        for i in np.random.default_rng(seed).permutation(table.num_rows).tolist():
            learner.learn(word_features(texts[i].as_py()), labels[i].as_py())
        return pa.table({"z": pa.array([learner.z.astype(np.float32).tobytes()]), "n": pa.array([learner.n.astype(np.float32).tobytes()])})

    return learn


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = 16_000, shard_rows: int = 4_000, rounds: int = 4) -> np.ndarray:
    """Weights learned from at most about ``rows`` labelled documents.

    The sample is dealt into shards of about ``shard_rows``. Each round, every
    shard continues from the common state and the states are averaged. Rows without a label are left out; without any
    labels all weights are zero.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = stored(hashed_sample(known, "id", rows), "toxicity-labels")
    shards = max(1, round(sample.count() / shard_rows))
    # The sample is bounded by ``rows``, so it is safe to broadcast.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(sample), "id")
    texts = stored(texts.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), "toxicity-sample")
    z = n = np.zeros((1 << BITS) + 1, np.float32)
    for step in range(rounds):
        states = texts.groupBy("shard").applyInArrow(_shard_pass(z, n, step), "z binary, n binary").collect()  # one state per shard
        if states:
            z = np.mean([np.frombuffer(s["z"], np.float32) for s in states], axis=0)
            n = np.mean([np.frombuffer(s["n"], np.float32) for s in states], axis=0)
    return Ftrl(z, n).weights().astype(np.float32)


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the model's probability that the whole text is toxic.

    Null and empty texts get the score of a text without any n-gram.
    """
    kept = np.flatnonzero(weights).astype(np.int32)
    compact = docs.sparkSession.sparkContext.broadcast((kept, weights[kept]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values = compact.value
        table = np.zeros((1 << BITS) + 1, np.float32)
        table[at] = values
        for batch in batches:
            out = []
            for text in batch.column("text"):
                features = word_features(text.as_py())
                hits = np.unique(features[table[features] != 0])
                out.append(1 / (1 + np.exp(-np.clip(float(table[hits].sum() + table[-1]), -35, 35))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.float64())], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, chosen by ID, is never learned from."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scores = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return scores.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
