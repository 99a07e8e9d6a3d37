"""Language identification with one Bloom filter for all languages.

Each slot of the filter holds a bit per language, so looking up an n-gram
returns every language that has it at once. Counting the bits over a text, less
the hits that chance alone would give, decides its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# ASCII letters lower-cased and bytes of other scripts kept; everything else becomes a space.
_LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
_SPACES = re.compile(rb" {2,}")
_PART = 1 << 20


def byte_grams(text: bytes) -> Iterator[np.ndarray]:
    """The four-byte windows of a normalised UTF-8 text as numbers, in parts of bounded size."""
    plain = np.frombuffer(b" " + _SPACES.sub(b" ", text.translate(_LETTERS)) + b"  ", np.uint8).astype(np.uint32)
    for start in range(0, len(plain) - 3, _PART):
        b = plain[start : start + _PART + 3]
        yield b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(rb"[A-Za-z]", text) is not None or any(c.isalpha() for c in text.decode("utf-8", "ignore")))


@dataclass
class LanguageFilter:
    """``masks`` has a row of slots for each 64 languages; ``chance`` is each language's share of false hits."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    @staticmethod
    def slots(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint32(32 - bits)
        return (grams * np.uint32(0x9E3779B1)) >> shift, ((grams ^ grams >> np.uint32(15)) * np.uint32(0x85EBCA77)) >> shift

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilter:
        """A filter of the n-grams of each language, with at least 16 slots per n-gram."""
        bits = max(12, int(np.ceil(np.log2(16 * max(1, sum(map(len, grams)))))))
        masks = np.zeros(((len(languages) + 63) // 64, 1 << bits), np.uint64)
        chance = np.zeros(len(languages))
        for k, own in enumerate(grams):
            bit = np.uint64(1 << k % 64)
            for slot in cls.slots(own.astype(np.uint32), bits):
                masks[k // 64][slot] |= bit
            chance[k] = np.mean(masks[k // 64] & bit != 0) ** 2
        return cls(languages, masks, chance)

    def decide(self, text: bytes) -> tuple[str, float]:
        """The language with the most n-grams of the text, and its share against the runner-up."""
        hits, total = np.zeros(len(self.languages)), 0
        bits = int(self.masks.shape[1]).bit_length() - 1
        for grams in byte_grams(text):
            first, second = self.slots(grams, bits)
            total += len(grams)
            for row, mask in enumerate(self.masks):
                found = mask[first] & mask[second]
                for k in range(row * 64, min(len(hits), row * 64 + 64)):
                    hits[k] += np.count_nonzero(found & np.uint64(1 << k % 64))
        hits = np.maximum(0.0, (hits - self.chance * total) / (1 - self.chance))
        best = int(np.argmax(hits))
        rest = np.delete(hits, best)
        against = hits[best] + (rest.max() if len(rest) else 0.0)
        return self.languages[best], float(hits[best] / against) if against else 1 / len(self.languages)


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", rows: int = 8_000, share: float = 0.02, least_rows: int = 200) -> LanguageFilter | None:
    """A filter learned from about ``rows`` documents with a text and a language; None without any.

    A language that would get fewer than ``least_rows`` of them gets about that
    many, or all it has, so that rare languages are learned on any size of table.
    An n-gram belongs to a language if at least ``share`` of the language's
    documents have it, which also bounds the size of the filter.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 0)).select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    # One row per language, so the window that adds them up is tiny.
    drawn = known.groupBy("lang").agg(F.count("*").alias("n")).select("lang", F.greatest(rows / F.sum("n").over(Window.partitionBy()), least_rows / F.col("n")).alias("drawn"))
    place = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 40)) / F.lit(1 << 40)
    known = known.join(F.broadcast(drawn), "lang").filter(place < F.col("drawn"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                own = np.unique(np.concatenate(list(byte_grams(text.as_py()))))
                # Number -1 stands for the document itself.
                values = np.append(own.astype(np.int64), -1)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(values), pa.string()), pa.array(values)], names=["lang", "gram"])

    texts = known.select("lang", F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(grams, "lang string, gram bigint").groupBy("lang", "gram").count()
    sizes = {r["lang"]: r["count"] for r in counts.filter("gram = -1").collect()}  # one row per language
    if not sizes:
        return None
    least = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(max(1.0, share * n))) for lang, n in sizes.items()])
    chosen = counts.filter((F.col("gram") >= 0) & (F.col("count") >= least)).groupBy("lang").agg(F.sort_array(F.collect_list("gram")).alias("grams")).collect()
    own = {r["lang"]: np.array(r["grams"], np.int64) for r in chosen}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))  # the most frequent first: it wins ties
    return LanguageFilter.build(languages, [own.get(lang, np.empty(0, np.int64)) for lang in languages])


def identify_languages(docs: DataFrame, model: LanguageFilter | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row of ``docs``; ``und`` with score 0 for a text that is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            found = [known.decide(t) if known and has_letter(t) else ("und", 0.0) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(decide, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents, chosen by ID, is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = identify_languages(docs, train_languages(docs.filter(~held_out)))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
