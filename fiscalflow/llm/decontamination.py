"""Finds benchmark passages in documents.

A benchmark item is cut into windows of ten words, each window into shingles of
five. The documents are read once for the shingles that any item has. Counted
over all documents, these give the order of rarity: a window can only occur
where its rarest shingle does, so only those are joined, and every candidate
that fits the document is then verified shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fiscalflow.llm.texts import ascii_lower, join_rows, packed, split_words, text_key
from fiscalflow.session import stored

# A word is a run of [^\x00-\x2F\x3A-\x60\x7B-\x7F] after lower-casing A-Z; these separate words before it.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW, SHINGLE = 10, 5

# Shingles of the items up to this number (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000


def _shingles(words: Column, sizes: list[int]) -> Column:
    """(at, h) of every run of ``size`` word hashes, for each size."""
    def of(k: int) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - k), lambda i: F.xxhash64(*[words[i + j] for j in range(k)]))
        return F.when(F.size(words) >= k, runs).otherwise(F.array().cast("array<bigint>"))
    return of(sizes[0]) if len(sizes) == 1 else F.flatten(F.array(*[of(k) for k in sizes]))


def item_shingles(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, item_version, n, k, at, h) for each shingle of each item; an item of fewer words than a shingle is one."""
    words = items.select(F.col(id_col).alias("item"), text_key(text_col).alias("item_version"), split_words(ascii_lower(F.col(text_col)), SEPARATORS).alias("words")).distinct()
    hashed = words.select("item", "item_version", F.size("words").alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("words")).filter("n > 0")
    parts = [
        hashed.filter(F.col("n") == k if k < SHINGLE else F.col("n") >= k).select("item", "item_version", "n", F.lit(k).alias("k"), F.posexplode(_shingles(F.col("words"), [k])).alias("at", "h"))
        for k in range(1, SHINGLE + 1)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def shingle_matches(docs: DataFrame, shingles: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, at, h, k): every place in a document that holds a shingle of some item."""
    wanted = shingles.select("h", "k").distinct()
    sizes = sorted(r["k"] for r in wanted.select("k").distinct().collect())  # five values at most
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)
    words = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("version"), split_words(ascii_lower(F.col(text_col)), SEPARATORS).alias("words"))
    hashed = words.select("id", "version", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    places = [hashed.select("id", "version", F.posexplode(_shingles(F.col("words"), [k])).alias("at", "h")).join(wanted.filter(F.col("k") == k), "h") for k in sizes]
    out = places[0] if places else hashed.select("id", "version", F.lit(0).alias("at"), F.lit(0).cast("long").alias("h"), F.lit(0).alias("k")).limit(0)
    for more in places[1:]:
        out = out.unionByName(more)
    return out.select("id", "version", "at", "h", "k")


def passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, version, item, start, end): the stretches of words in which whole windows of an item occur.

    Empty tables and null texts have no passages. Repeated items and rows give
    each passage once.
    """
    shingles = stored(item_shingles(items, item_col, item_text), "item-shingles")
    matches = stored(shingle_matches(docs, shingles, id_col, text_col), "shingle-matches")
    counts = stored(matches.groupBy("h").agg(F.count("*").alias("df")), "shingle-counts")

    # The prefix of a window under exact containment is its rarest shingle; one that no document has rules the window out.
    ranked = shingles.join(counts, "h", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    length = F.least("n", F.lit(WINDOW))
    last = length - F.col("k")
    spread = ranked.withColumn("window", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - last), F.least(F.col("at"), F.col("n") - length))))
    item = ["item", "item_version"]
    rarest = spread.groupBy(*item, "window").agg(F.min(F.struct("df", "h", "at")).alias("r")).filter("r.df > 0")
    prefix = rarest.select(*item, F.col("r.h").alias("h"), F.col("r.at").alias("item_at")).distinct()

    shift = F.col("at") - F.col("item_at")
    candidates = matches.join(prefix, "h").select("id", "version", *item, shift.alias("shift")).distinct()

    # Verification: which shingles of the item, at that shift, does the document really have, in unbroken runs?
    document = ["id", "version"]
    expected = join_rows(candidates, shingles, item).withColumn("at", F.col("at") + F.col("shift"))
    found = join_rows(expected, matches, [*document, "at", "h"], "left_semi")
    place = Window.partitionBy(*document, *item, "shift").orderBy("at")
    runs = found.withColumn("run", F.col("at") - F.row_number().over(place)).groupBy(*document, *item, "shift", "run", "n", "k").agg(F.min("at").alias("start"), F.count("*").alias("long"))
    whole = runs.filter(F.col("long") > F.least("n", F.lit(WINDOW)) - F.col("k"))
    return whole.select(*document, "item", "start", (F.col("start") + F.col("long") + F.col("k") - 1).alias("end"))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document with a passage: (id, version, n_hit, n_items, items): words inside passages, and the items as sorted text.

    An item without an ID marks words but is not listed.
    """
    spans = passages(docs, items, id_col, text_col, item_col, item_text)
    before = Window.partitionBy("id", "version").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), "start")))
    return spans.withColumn("fresh", fresh).groupBy("id", "version").agg(
        F.sum("fresh").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with their columns unchanged."""
    found = stored(contamination(docs, items, id_col, text_col).select("id", "version"), "contaminated")
    rows = docs.select(packed(docs), F.col(id_col).alias("id"), text_key(text_col).alias("version"))
    return join_rows(rows, found, ["id", "version"], "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from."""
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination(docs, items)
    sizes = docs.select(F.col("doc_id").alias("id"), text_key("text").alias("version"), F.size(split_words(F.col("text"), SEPARATORS)).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0))
    return join_rows(sizes, found, ["id", "version"], "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
