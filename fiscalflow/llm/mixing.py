"""Fits how often each document should be read so that domains get their target share of tokens.

A classifier trained on labelled documents gives every document a share in each
domain. Projected-gradient least squares then fits a nonnegative rate per
document: starting from reading everything once, each step sums the expected
tokens per domain over all documents and moves the rates towards the targets.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.llm.texts import ascii_lower, hashed_sample, join_rows, packed, split_words, text_key
from fiscalflow.session import stored

# Token shares of the training mix by domain of the labelled documents.
TARGETS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}


def label_domain() -> Column:
    """The domain that a row of quality and toxicity labels stands for; null when a label is missing."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")


def domain_shares(docs: DataFrame, labels: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text", training_rows: int = 20_000, features: int = 1 << 16) -> DataFrame:
    """(id, version, n_tokens, shares): every row of ``docs`` with its posterior per domain.

    ``labels`` has an ID and a ``domain``. The classifier is fitted on at most
    about ``training_rows`` labelled rows. With labels for one domain only (or
    none), every document belongs to it (or to the first domain).
    """
    known = labels.filter(F.col("domain").isin(domains)).select(F.col(id_col).alias("id"), F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).alias("label"))
    sample = stored(hashed_sample(known, "id", training_rows).select("id", (F.col("label") - 1).cast("double").alias("label")), "mixing-labels")
    words = split_words(ascii_lower(F.col(text_col)))
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("version"), words.alias("words"))
    hashing = HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="features")
    seen = [int(r["label"]) for r in sample.select("label").distinct().collect()]  # one row per domain
    tokens = F.size("words").cast("long").alias("n_tokens")
    if len(seen) < 2:
        only = seen[0] if seen else 0
        return rows.select("id", "version", tokens, F.array(*[F.lit(float(k == only)) for k in range(len(domains))]).alias("shares"))
    # The sample is bounded by training_rows, so its IDs are safe to broadcast.
    # Few partitions, because every pass of the fit returns the gradient of all features from each.
    training = stored(hashing.transform(rows.join(F.broadcast(sample), "id")).select("label", "features").repartition(8), "mixing-training")
    model = LogisticRegression(maxIter=40, regParam=0.002, family="multinomial").fit(training)
    scored = model.transform(hashing.transform(rows))
    shares = vector_to_array("probability")
    every = F.array(*[F.coalesce(F.get(shares, F.lit(k)), F.lit(0.0)) for k in range(len(domains))])
    return scored.select("id", "version", tokens, every.alias("shares"))


def fitted_rate(weights: DataFrame, targets: list[float], stay: float = 0.0002, tolerance: float = 0.0002, steps: int = 30) -> Column:
    """The rate of a row with array ``shares``, as an expression of one fitted number per domain.

    ``weights`` has ``n_tokens`` and ``shares``. Least squares weighs the
    misses of the targets (as shares of all tokens) against leaving the rate
    of 1, which counts ``stay`` times as much. So a domain that hardly any
    document has cannot drive a rate above 1 + target / stay.

    A rate is 1 less the gradients of all steps so far, projected to 0 where
    that is negative; a row therefore needs one number per domain however
    many steps there were. Each step reads the table once and returns a few
    sums per pair of domains. They scale the gradient by how much the domains
    overlap in documents still read; a step that went too far is halved.
    """
    domains = range(len(targets))
    share = lambda k: F.col("shares")[k]
    total = weights.agg(F.sum("n_tokens")).first()[0]
    goal, weight = np.array(targets) * (total or 0), stay * (total or 0)

    def rate(moved: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), sum((share(k) * float(-m) for k, m in enumerate(moved)), F.lit(1.0)))

    moved = base = move = np.zeros(len(targets))
    lowest = np.inf
    for _ in range(steps if total else 0):
        now = weights.withColumn("rate", rate(moved))
        tokens, still = F.col("n_tokens") * F.col("rate"), F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        sums = now.agg(
            F.sum(tokens * F.col("rate")),
            *[F.sum(tokens * share(k)) for k in domains],
            *[F.sum(still * share(j) * share(k)) for j in domains for k in domains],
        ).first()
        have, overlap = np.array(sums[1 : 1 + len(targets)]), np.reshape(sums[1 + len(targets) :], (len(targets), -1))
        gradient = have - goal - weight * moved
        if np.all(np.abs(gradient) <= tolerance * total):
            break
        value = sums[0] / 2 + moved @ goal + weight * (moved @ moved) / 2
        if value > lowest:
            move = move / 2
        else:
            base, lowest = moved, value
            move = np.linalg.solve(overlap + weight * np.eye(len(targets)), gradient)
        moved = base + move
    return rate(moved)


def mix_documents(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, version, n_tokens, shares, rate) for every row of ``docs``; ``shares`` has a field per domain.

    ``labels`` has an ID and a ``domain``. A rate of 2 means reading the
    document twice per epoch, 0 leaving it out. Empty and null texts have no
    tokens; their rate follows their shares. A domain without any expected
    tokens cannot reach its target; the others still come close to theirs.
    """
    domains = sorted(targets)
    shares = stored(domain_shares(docs, labels, domains, id_col, text_col), "mixing-shares")
    rate = fitted_rate(shares.select("n_tokens", "shares"), [targets[d] for d in domains])
    named = F.struct(*[F.col("shares")[k].alias(d) for k, d in enumerate(domains)])
    return shares.withColumn("rate", rate).select("id", "version", "n_tokens", named.alias("shares"), "rate")


def with_rates(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``rate``, which replaces a column of that name."""
    rates = mix_documents(docs, labels, targets, id_col, text_col).select("id", "version", "rate").dropDuplicates(["id", "version"])
    rows = docs.drop("rate")
    rows = rows.select(packed(rows), F.col(id_col).alias("id"), text_key(text_col).alias("version"))
    return join_rows(rows, rates, ["id", "version"], "left").select("row.*", "rate")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rate of every document for the default training mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("domain", label_domain())
    return mix_documents(docs, labels).select(F.col("id").alias("doc_id"), "n_tokens", "shares.*", "rate")
