"""Turns raw documents into a training mix, stage by stage.

Bad documents go, then repeated lines, near copies and benchmark passages;
what is left gets the rate at which to read each document. Every stage is
written to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.llm.decontamination import drop_contaminated
from fiscalflow.llm.line_dedup import without_repeated_lines
from fiscalflow.llm.mixing import label_domain, with_rates
from fiscalflow.llm.ngram_join import keep_one_per_group
from fiscalflow.llm.quality_rules import keep_good_documents
from fiscalflow.session import stored


def reject_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return without_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents left, each with its reading rate."""
    return with_rates(docs, spark.read.parquet(f"{folder}/labels.parquet").withColumn("domain", label_domain()))


STAGES = [
    ("quality rules", reject_bad_documents),
    ("line dedup", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
