"""Finds leaked secrets and sorts out false alarms with a random forest.

Every long run of letters and digits is a candidate, also several in one word. What tells a key from an
order number or a compound word is learned from labelled findings: length, how
often the kind of character changes, how much of it is made of dictionary
words, whether it sits in a path or address, and the words and names before it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.texts import hashed_sample, join_rows, split_words, text_key
from fiscalflow.session import stored

MIN_LENGTH = 12
CANDIDATE = r"[A-Za-z0-9+/_-]{12,}"
# The last name with a value in what stands before a candidate, of which the nearest characters are searched.
NAME = r"([A-Za-z]+)[\"']*[=:][^=:]*$"
NEAREST = 60
KEY = ["id", "version", "at", "part"]
NUMBERS = ["length", "changes", "digits", "capitals", "dictionary", "in_path"]
CUES = 64


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, at, part, candidate, word, cues): every long run, with the number of its word and its own number in there.

    ``word`` is the run with what surrounds it in its word, up to the runs next to it.
    """
    words = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("version"), split_words(F.col(text_col)).alias("words"))
    long = F.filter(F.transform("words", lambda w, i: F.when(F.octet_length(w) >= MIN_LENGTH, F.struct(i.alias("at"), w.alias("word")))), lambda x: x.isNotNull())
    near = lambda k: F.coalesce(F.get("words", F.col("hit.at") - k), F.lit(""))
    found = words.select("id", "version", "words", F.explode(F.filter(long, lambda x: x["word"].rlike(CANDIDATE))).alias("hit"))
    found = found.select("id", "version", F.col("hit.at").alias("at"), F.lower(near(1)).alias("before"), F.lower(near(2)).alias("earlier"), F.regexp_extract_all("hit.word", F.lit(CANDIDATE), F.lit(0)).alias("runs"), F.split("hit.word", CANDIDATE).alias("gaps"))
    # There is one gap more than runs: gap i stands before run i.
    gap = lambda i: F.get("gaps", i)
    runs = F.transform("runs", lambda run, i: F.struct(
        i.alias("part"), run.alias("candidate"), F.concat(gap(i), run, gap(i + 1)).alias("word"),
        F.right(F.concat(F.coalesce(F.get("runs", i - 1), F.lit("")), gap(i)), F.lit(NEAREST)).alias("lead"),
    ))
    found = found.select("id", "version", "at", "before", "earlier", F.explode(runs).alias("run")).select("id", "version", "at", "before", "earlier", "run.*")
    name = F.lower(F.regexp_extract("lead", NAME, 1))
    return found.select(*KEY, "candidate", "word", F.array("before", "earlier", F.concat(F.lit("^"), name)).alias("cues"))


def dictionary(docs: DataFrame, text_col: str = "text", documents: int = 20) -> DataFrame:
    """(piece): words of at least three letters that at least ``documents`` documents have."""
    words = docs.select(F.explode(F.array_distinct(split_words(F.lower(text_col), r"[^\p{L}]+"))).alias("piece"))
    return words.filter(F.char_length("piece") >= 3).groupBy("piece").count().filter(F.col("count") >= documents).select("piece")


def described(found: DataFrame, known: DataFrame) -> DataFrame:
    """``found`` with the numbers that the forest looks at."""
    c, length = F.col("candidate"), F.char_length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    pieces = found.select(*KEY, F.explode(split_words(F.lower("word"), r"[^\p{L}]+")).alias("piece"))
    covered = pieces.join(known, "piece").groupBy(*KEY).agg(F.sum(F.char_length("piece")).alias("covered"))
    return join_rows(found, covered, KEY, "left").select(
        *KEY, "candidate", "cues",
        length.cast("double").alias("length"),
        (F.char_length(kinds) / length).alias("changes"),
        (F.char_length(F.regexp_replace(c, "[^0-9]+", "")) / length).alias("digits"),
        (F.char_length(F.regexp_replace(c, "[^A-Z]+", "")) / length).alias("capitals"),
        (F.coalesce("covered", F.lit(0)) / F.char_length("word")).alias("dictionary"),
        F.col("word").rlike(r"[/@]|\.[A-Za-z]").cast("double").alias("in_path"),
    )


def scan_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = 20_000) -> DataFrame:
    """(id, at, part, candidate, score, secret) for every candidate in ``docs``.

    ``findings`` are reviewed candidates: ``candidate`` and ``secret`` (1 a
    real secret, 0 a false alarm). At most about ``training_rows`` of them are
    learned from, up to half of them real secrets, which are far rarer than long
    words. ``at`` is the number of the word and ``part`` that of the candidate in it. Without findings of both
    sorts nothing can be sorted out: all candidates get score 0.5 and stay.
    Null and empty texts have no candidates.
    """
    found = stored(candidates(docs, id_col, text_col), "secret-candidates")
    rows = stored(described(found, dictionary(docs, text_col)), "secret-numbers")
    reviewed = findings.filter(F.col("secret").isin(0, 1)).groupBy("candidate").agg(F.max("secret").cast("double").alias("label"))
    # The sample is bounded by training_rows, so it is safe to broadcast.
    reviewed = stored(reviewed, "secret-reviewed")
    halves = [hashed_sample(reviewed.filter(F.col("label") == label), "candidate", training_rows // 2) for label in (0, 1)]
    sample = stored(halves[0].union(halves[1]), "secret-labels")
    features = lambda df: VectorAssembler(inputCols=[*NUMBERS, "near"], outputCol="features").transform(HashingTF(numFeatures=CUES, binary=True, inputCol="cues", outputCol="near").transform(df))
    # A secret that many documents repeat counts once.
    training = stored(features(rows.join(F.broadcast(sample), "candidate").dropDuplicates(["candidate"])).select("features", "label"), "secret-training")
    if training.select("label").distinct().count() < 2:
        return rows.select("id", "at", "part", "candidate", F.lit(0.5).alias("score"), F.lit(True).alias("secret"))
    model = RandomForestClassifier(numTrees=30, maxDepth=6, featureSubsetStrategy="onethird", seed=1).fit(training)
    score = vector_to_array("probability")[1]
    return model.transform(features(rows)).select("id", "at", "part", "candidate", score.alias("score"), (score >= 0.5).alias("secret"))
