"""Removes lines that an earlier document already holds.

Line hashes seen so far live in sorted runs. Each batch of documents, in ID
order, is anti-joined with the runs; what is new becomes a run of its own, and
every few runs of a level are merged into one of the next level, so an arriving
batch meets few runs however many came before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.texts import SPACE, ascii_lower, join_rows, packed, text_key
from fiscalflow.session import stored

HASH = ["h1", "h2"]


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """(id, version, at, h1, h2): every line whose key is long enough, with a 128-bit hash of the key.

    The key is the line without surrounding whitespace and with A-Z lower-cased.
    """
    lines = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("version"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
    keys = lines.select("id", "version", "at", F.btrim("line", F.lit(SPACE)).alias("key")).filter(F.char_length("key") >= min_chars)
    keys = keys.withColumn("key", ascii_lower(F.col("key")))
    return keys.select("id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"))


class LineRuns:
    """The levelled runs of known line hashes. ``fanout`` runs of a level are merged into one of the next."""

    def __init__(self, fanout: int = 2):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._push(self._write(merged), level + 1)

    def _write(self, keys: DataFrame) -> DataFrame:
        return stored(keys.repartitionByRange(*HASH).sortWithinPartitions(*HASH), "line-run")

    def add(self, lines: DataFrame) -> DataFrame:
        """The (id, version, at) of ``lines`` that repeat a line of an earlier batch or of a smaller ID in this one."""
        mixed = (F.min("id") != F.max("id")) | ((F.count("id") > 0) & (F.count("id") < F.count("*")))
        keys = lines.groupBy(*HASH).agg(F.min("id").alias("first"), F.coalesce(mixed, F.lit(False)).alias("mixed"))
        runs = [run for level in self.levels for run in level]
        known = reduce(DataFrame.union, runs) if runs else keys.select(*HASH).limit(0)
        met = stored(keys.join(known.withColumn("known", F.lit(True)).hint("merge"), HASH, "left"), "line-matches")
        old = F.col("known").isNotNull()
        self._push(self._write(met.filter(~old).select(*HASH)), 0)
        repeated = met.filter(old | F.col("mixed")).select(*HASH, "first", old.alias("old"))
        hits = lines.join(repeated, HASH)
        return hits.filter(F.col("old") | ~F.col("id").eqNullSafe(F.col("first"))).select("id", "version", "at")


def repeated_lines(lines: DataFrame, batches: int = 4, fanout: int = 2) -> DataFrame:
    """(id, version, at) of every line that a smaller ID also holds, found batch by batch in ID order.

    A null ID counts as one document after all others.
    """
    lines = stored(lines, "lines")
    splits = lines.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else None
    cuts = sorted(set(splits or []))
    runs, found = LineRuns(fanout), []
    for low, high in zip([None, *cuts], [*cuts, None]):
        above = F.lit(True) if low is None else (F.col("id") > low) | F.col("id").isNull()
        below = F.lit(True) if high is None else F.col("id") <= high
        found.append(runs.add(lines.filter(above & below)))
    return reduce(DataFrame.union, found)


def kept_lines(lines: Column, dropped: Column) -> Column:
    """``lines`` without the (sorted, 0-based) positions ``dropped``, in time proportional to both."""
    start = lambda j: F.coalesce(F.get(dropped, j - 1) + 2, F.lit(1))
    end = lambda j: F.coalesce(F.get(dropped, j), F.size(lines))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), lambda j: F.slice(lines, start(j), end(j) - start(j) + 1)))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **batching) -> DataFrame:
    """``row`` (the document as it came), ``kept_text``, ``n_lines`` and ``n_dropped`` for every row of ``docs``.

    A null text is one empty line. Rows that repeat an ID count as the same
    document and keep each other's lines.
    """
    found = repeated_lines(document_lines(docs, id_col, text_col), **batching)
    drops = found.distinct().groupBy("id", "version").agg(F.sort_array(F.collect_list("at")).alias("dropped"))
    rows = docs.select(packed(docs), F.col(id_col).alias("id"), text_key(text_col).alias("version"), F.coalesce(F.col(text_col), F.lit("")).alias("full_text"))
    joined = join_rows(rows, drops, ["id", "version"], "left")
    lines = F.split("full_text", "\n")
    return joined.withColumn("lines", lines).select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("full_text")).otherwise(F.array_join(kept_lines(F.col("lines"), F.col("dropped")), "\n")).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of what is left."""
    out = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and the length column, if there is one, brought up to date."""
    out = drop_repeated_lines(docs, id_col, text_col)
    kept = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row")[text_col])
    length = F.when(F.col("n_dropped") > 0, F.char_length("kept_text")).otherwise(F.col("row")[length_col]) if length_col in docs.columns else None
    changed = {text_col: kept, length_col: length}
    return out.select(*[(changed[c].cast(docs.schema[c].dataType) if changed.get(c) is not None else F.col("row")[c]).alias(c) for c in docs.columns])
