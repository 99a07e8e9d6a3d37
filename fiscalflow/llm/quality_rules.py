"""Rule-based quality filter whose cutoffs carry a guarantee.

Every document gets a few signals (symbols per word, capitals, repetition). A
fixed base rule rejects documents that are too short or too repetitive. Each
further rule rejects above a cutoff. The cutoffs are made stricter one by one for
as long as labelled good documents prove, by an exact binomial test per
stratum, that all rules together reject at most a stated share of good documents.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fiscalflow.llm.texts import SPACE, join_rows, packed, split_words, text_key
from fiscalflow.session import stored

SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5

# Cutoffs of each signal from lenient to strict; a document above the chosen one is rejected.
# They are tested in this order, so the signal that finds most junk comes first.
CUTOFFS = {
    "symbol_rate": (1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "capital_rate": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15),
    "repeat_rate": (0.18, 0.15, 0.12, 0.09, 0.06),
    "dup_line_rate": (0.8, 0.6, 0.4, 0.3, 0.2),
}


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One narrow row of counts per document: ``id``, ``version`` (tells repeated IDs apart), ``stratum`` and the counts.

    Repeated windows are found by sorting window hashes, and only in the
    documents that have any, so a long text costs n log n.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("version"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), text.alias("t"))
    out = out.withColumn("words", split_words(F.col("t")))
    out = out.withColumn("lines", F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
    out = out.select(
        "id", "version", "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("t") - F.char_length(F.regexp_replace("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.char_length(F.regexp_replace("t", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    h = F.col("hashes")
    window = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))
    out = out.withColumn("windows", F.when(F.size(h) >= WINDOW, window).otherwise(F.array().cast("array<bigint>"))).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    sortable = F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("at")))
    out = out.withColumn("placed", F.when(repeats, F.sort_array(sortable))).drop("windows")
    p = F.col("placed")
    twice = F.filter(p, lambda x, i: F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False)))
    out = out.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("placed")
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + WINDOW - F.greatest(F.lit(0), a["end"] - s)).alias("n"), (s + WINDOW).alias("end")),
        lambda a: a["n"],
    )
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")
    return out.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _rates() -> dict[str, Column]:
    return {
        "symbol_rate": F.try_divide("n_symbols", "n_words"),
        "capital_rate": F.try_divide("n_capitals", "word_chars"),
        "repeat_rate": F.try_divide("n_repeat_words", "n_words"),
        "dup_line_rate": F.try_divide("n_dup_lines", "n_lines"),
    }


def binomial_tail(n: Column, k: Column, risk: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, risk), summed exactly term by term; 1 where k is not below the mean."""
    odds = F.log(F.lit(risk / (1 - risk)))
    start = n * F.log(F.lit(1 - risk))
    step = lambda a, i: (a["l"] + F.log((n - i + 1) / i) + odds)
    total = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))),
        F.struct(start.alias("l"), F.exp(start).alias("s")),
        lambda a, i: F.struct(step(a, i).alias("l"), (a["s"] + F.exp(step(a, i))).alias("s")),
        lambda a: a["s"],
    )
    return F.when(k >= n * risk, F.lit(1.0)).when(k == 0, F.exp(start)).otherwise(total)


def certified_cutoffs(signals: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", risk: float = 0.02, confidence: float = 0.95, first_share: float = 0.99) -> DataFrame:
    """Per stratum, the strictest cutoff of each rule that is proven safe, or null.

    ``labels`` holds 1 for good documents. ``risk`` is the largest share of
    good documents that all rules together may reject. Each step makes one
    cutoff stricter and tests the good documents that any rule then rejects.
    Until a step fails, the order of the steps is fixed, which needs no
    correction; they get ``first_share`` of the stratum's error probability.
    A failed step ends its rule only. What is tested after it depends on where
    that was, so the rest of the error is shared by all combinations of cutoffs.
    The strata share the error too (Bonferroni): with four of them, one needs
    about 220 good documents for its first cutoff.
    """
    rates, rules = _rates(), list(CUTOFFS)
    good = labels.filter(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct()
    held = signals.filter(~F.col("base_failed")).join(good, "id")
    # The number of cutoffs that a document is above says all about it, so a stratum has few sorts of documents.
    above = [sum((F.coalesce(rates[r] > c, F.lit(False)).cast("int") for c in cuts), F.lit(0)).alias(r) for r, cuts in CUTOFFS.items()]
    sorts = held.select("stratum", *above).groupBy("stratum", *rules).agg(F.count("*").alias("n"))
    counts = sorts.groupBy("stratum").agg(F.sum("n").alias("n"), F.collect_list(F.struct(F.array(*rules).alias("above"), "n")).alias("sorts"))
    # One row per stratum, so the window that counts the strata is tiny.
    counts = counts.withColumn("level", F.lit(1 - confidence) / F.count("*").over(Window.partitionBy()))
    later = (1 - first_share) / prod(len(cuts) + 1 for cuts in CUTOFFS.values())

    # ``cuts`` has the number of cutoffs passed by each rule; a document above the last of them is rejected.
    def rejected(cuts: Column) -> Column:
        hit = lambda x: F.exists(F.zip_with(x["above"], cuts, lambda a, c: (c > 0) & (a >= c)), lambda y: y)
        return F.aggregate("sorts", F.lit(0).cast("long"), lambda k, x: k + F.when(hit(x), x["n"]).otherwise(0))

    def step(state: Column, rule: Column) -> Column:
        stricter = F.transform(state["cuts"], lambda c, i: c + (i == rule).cast("int"))
        level = F.col("level") * F.when(state["failed"] < 0, first_share).otherwise(later)
        safe = binomial_tail(F.col("n"), rejected(stricter), risk) <= level
        tested = F.when(safe, F.struct(stricter.alias("cuts"), state["failed"].alias("failed"))).otherwise(F.struct(state["cuts"].alias("cuts"), rule.alias("failed")))
        return F.when(state["failed"] == rule, state).otherwise(tested)

    steps = F.array(*[F.lit(i) for i, cuts in enumerate(CUTOFFS.values()) for _ in cuts])
    start = F.struct(F.array(*[F.lit(0) for _ in rules]).alias("cuts"), F.lit(-1).alias("failed"))
    passed = counts.select("stratum", "n", F.aggregate(steps, start, step, lambda state: state["cuts"]).alias("cuts"))
    strictest = [F.get(F.array(*map(F.lit, cuts)), F.col("cuts")[i] - 1).alias(f"max_{r}") for i, (r, cuts) in enumerate(CUTOFFS.items())]
    return passed.select("stratum", F.col("n").alias("n_good"), *strictest)


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", **limits) -> DataFrame:
    """``text_signals`` plus ``kept``: false where the base rule or a certified cutoff rejects.

    A null text counts as empty and fails the base rule; a null stratum is a
    stratum of its own; repeated rows are judged one by one; without labels
    only the base rule rejects. Only the two named columns and the stratum
    are read, so further columns cannot clash.
    """
    signals = stored(text_signals(docs, id_col, text_col, stratum_col), "quality-signals")
    # A certified stratum has hundreds of labelled documents, so the cutoffs are few.
    cutoffs = certified_cutoffs(signals, labels, id_col, **limits).filter(F.coalesce(*[F.col(f"max_{r}") for r in CUTOFFS]).isNotNull())
    judged = signals.join(F.broadcast(cutoffs), "stratum", "left")
    above = [F.coalesce(rate > F.col(f"max_{r}"), F.lit(False)) for r, rate in _rates().items()]
    rejected = F.col("base_failed")
    for test in above:
        rejected = rejected | test
    return judged.withColumn("kept", ~rejected).select(*signals.columns, "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    verdicts = quality_verdicts(docs, labels, id_col, text_col)
    rejected = stored(verdicts.filter(~F.col("kept")).select("id", "version").distinct(), "quality-rejected")
    rows = docs.select(packed(docs), F.col(id_col).alias("id"), text_key(text_col).alias("version"))
    return join_rows(rows, rejected, ["id", "version"], "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    return quality_verdicts(docs, labels).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
