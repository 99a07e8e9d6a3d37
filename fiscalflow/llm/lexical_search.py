"""Ranks all documents for each query text by weighted shared terms, exactly.

A score is an inner product of the query's terms with a document's term values.
Tasks gather their documents in blocks and build a ball tree over each: the
centroid and radius of a ball bound every score inside it, so a query visits
the most promising balls first and stops when none can reach its best results
so far. Scores themselves are computed in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.llm.texts import text_key
from fiscalflow.session import stored

# A term is a run of [^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F], with only A-Z lower-cased: letters, digits, other scripts.
PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

# Query terms that one pass over the documents looks for (about 100 bytes each in every task); more queries take more passes.
PASS_TERMS = 1_000_000

# Numbers in the matrix of one block of documents: documents times the query terms that they hold.
BLOCK_CELLS = 4_000_000
LEAF_ROWS = 64


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN).split()


class BallTree:
    """Balls over the rows of ``points``, each split in two along the line between two far rows.

    ``order`` lists the rows so that a ball holds ``order[low:high]``. Rounding
    can only make a radius larger than needed.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(points))
        self.low, self.high, self.left, centroids, radii = [], [], [], [], []
        waiting = [(0, len(points), None)]
        while waiting:
            low, high, parent = waiting.pop()
            rows = points[self.order[low:high]]
            centroid = rows.mean(axis=0)
            far = np.sqrt(np.square(rows - centroid).sum(axis=1))
            node = len(self.low)
            if parent is not None:
                self.left[parent].append(node)
            self.low.append(low)
            self.high.append(high)
            self.left.append([])
            centroids.append(centroid)
            radii.append(far.max() + 1e-9 * np.sqrt(np.square(rows).sum(axis=1).max()))
            if high - low <= leaf_rows or far.max() <= 1e-9 * np.abs(centroid).max():
                continue
            pivot = rows[far.argmax()]
            other = rows[np.square(rows - pivot).sum(axis=1).argmax()]
            side = np.argsort(rows @ (other - pivot), kind="stable")
            self.order[low:high] = self.order[low:high][side]
            middle = (low + high) // 2
            waiting += [(low, middle, node), (middle, high, node)]
        self.centroids, self.radii = np.array(centroids), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per ball and query, a number that no inner product with a row of the ball exceeds."""
        length = np.sqrt(np.square(queries).sum(axis=1))
        return (self.centroids @ queries.T + self.radii[:, None] * length) * (1 + 1e-9) + 1


class Best:
    """The ``k`` best documents per query so far; equal scores go by ascending ID, null IDs last."""

    def __init__(self, queries: int, k: int):
        self.k, self.found = k, [[] for _ in range(queries)]

    def worst(self, query: int) -> int:
        """The score to reach: that of the last document of a full list, else 1."""
        found = self.found[query]
        return -found[-1][0] if len(found) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: list) -> None:
        fresh = [(-int(scores[i]), ids[i] is None, ids[i]) for i in np.flatnonzero(scores >= self.worst(query)).tolist()]
        if fresh:
            self.found[query] = heapq.nsmallest(self.k, self.found[query] + fresh, key=lambda r: r if not r[1] else r[:2])


def search_block(ids: list, values: np.ndarray, columns: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, best: Best) -> int:
    """Add the documents of one block to ``best``; returns how many rows were scored.

    ``values`` holds a row per document and a column per term in ``columns``; a
    query is its terms and how often it has each.
    """
    place = np.full(len(weights), -1)
    place[columns] = np.arange(len(columns))
    scale = np.sqrt(weights[columns])
    tree = BallTree(values * scale)
    wanted = np.zeros((len(queries), len(columns)))
    parts = []
    for q, (used, times) in enumerate(queries):
        here = place[used] >= 0
        at = place[used[here]]
        wanted[q, at] = times[here] * scale[at]
        parts.append((at, times[here] * weights[used[here]]))
    bounds, scored = tree.bounds(wanted), 0
    for q, (at, factor) in enumerate(parts):
        if not len(at):
            continue
        heap = [(-bounds[0, q], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if -bound < best.worst(q):
                break
            if tree.left[node]:
                for child in tree.left[node]:
                    heapq.heappush(heap, (-bounds[child, q], child))
                continue
            rows = tree.order[tree.low[node] : tree.high[node]]
            scored += len(rows)
            best.add(q, values[rows[:, None], at] @ factor, [ids[i] for i in rows.tolist()])
    return scored


def query_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, version, term, times) for each distinct row of ``items`` and each of its terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                found = Counter(terms(text.as_py()))
                same = pa.array([i] * len(found), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(same), batch.column("version").take(same), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                    names=["item", "version", "term", "times"],
                )

    texts = items.select(F.col(id_col).alias("item"), text_key(text_col).alias("version"), F.col(text_col).cast("binary").alias("text")).dropDuplicates(["item", "version"])
    return texts.mapInArrow(count, f"item {texts.schema['item'].dataType.simpleString()}, version bigint, term binary, times bigint")


def term_lists(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, times) per document: its number of terms, and those of ``vocabulary`` by position."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {term: i for i, term in enumerate(shared.value)}
        for batch in batches:
            sizes, used, times = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                at = np.fromiter((i for i in map(places.get, words) if i is not None), np.int32)
                found, often = np.unique(at, return_counts=True)
                sizes.append(len(words))
                used.append(found)
                times.append(often)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(used, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], names=["id", "n", "terms", "times"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n bigint, terms array<int>, times array<bigint>")


def _ranked_pass(docs: DataFrame, rows: list, item_type: str, k: int, id_col: str, text_col: str) -> DataFrame:
    """(item, version, id, score): the best documents of every task for the queries whose terms are ``rows``."""
    spark = docs.sparkSession
    vocabulary = sorted({bytes(r["term"]) for r in rows})
    places = {term: i for i, term in enumerate(vocabulary)}
    lists = stored(term_lists(docs, vocabulary, id_col, text_col), "term-lists")
    total = lists.filter("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for r in lists.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # no more rows than the vocabulary
        holding[r["t"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    grouped: dict[tuple, list] = {}
    for r in rows:
        grouped.setdefault((r["item"], r["version"]), []).append((places[bytes(r["term"])], r["times"]))
    keys = list(grouped)
    queries = [(np.array([t for t, _ in g]), np.array([c for _, c in g], np.int64)) for g in grouped.values()]
    shared = spark.sparkContext.broadcast((queries, weights))
    n_docs, n_terms = int(total["docs"]), int(total["terms"])
    id_type = lists.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best, block, columns = Best(len(queries), k), [], set()

        def finish() -> None:
            used = np.array(sorted(columns))
            values = np.zeros((len(block), len(used)), np.int64)
            for row, (_, n, at, times) in enumerate(block):
                values[row, np.searchsorted(used, at)] = 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * n * n_docs // n_terms))
            search_block([b[0] for b in block], values, used, queries, weights, best)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column("id").type
            for doc, n, at, times in zip(batch.column("id").to_pylist(), batch.column("n").to_pylist(), batch.column("terms"), batch.column("times")):
                if len(at):
                    wider = columns | set(at.as_py())
                    if block and (len(block) + 1) * len(wider) > BLOCK_CELLS:
                        finish()
                        block, wider = [], set(at.as_py())
                    columns = wider
                    block.append((doc, n, at.values.to_numpy(), times.values.to_numpy()))
        if block:
            finish()
        found = [(q, *r) for q, rows in enumerate(best.found) for r in rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in found], pa.int32()), pa.array([r[3] for r in found], id_type), pa.array([-r[1] for r in found], pa.int64())], names=["query", "id", "score"])

    found = lists.filter(F.size("terms") > 0).mapInArrow(search, f"query int, id {id_type}, score bigint")
    names = spark.createDataFrame([(q, *key) for q, key in enumerate(keys)], f"query int, item {item_type}, version bigint")
    return found.join(F.broadcast(names), "query").select("item", "version", "id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, version, rank, id, score): the ``k`` best documents with a score above 0 for each query text.

    The score sums, over the query's terms with repeats, a weight that falls
    with the number of documents holding the term, times a value that rises
    with the term's occurrences in the document and falls with its length.
    Equal scores go by ascending ID, null IDs last. Rows that repeat a query
    count once, queries that share an ID with another text are apart (by
    ``version``), and repeated documents are ranked one by one. Queries
    without terms, and empty tables, have no results.
    """
    wanted = stored(query_terms(items, item_col, item_text), "query-terms")
    passes = -(-wanted.count() // PASS_TERMS)
    item_type = wanted.schema["item"].dataType.simpleString()
    share = F.pmod(F.xxhash64("item", "version"), F.lit(max(passes, 1)))
    found = docs.sparkSession.createDataFrame([], f"item {item_type}, version bigint, id {docs.schema[id_col].dataType.simpleString()}, score bigint")
    for number in range(passes):
        rows = wanted.filter(share == number).collect()  # about PASS_TERMS rows
        if rows:
            found = found.union(stored(_ranked_pass(docs, rows, item_type, k, id_col, text_col), "ranked-documents"))
    order = Window.partitionBy("item", "version").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item", "version", "rank", "id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").cast("long").alias("doc_id"), "score")
