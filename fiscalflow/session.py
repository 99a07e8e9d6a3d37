"""Spark session helpers.

Jobs take an existing session. ``get_session`` builds one for local runs and
tests; on a cluster the session comes from the launcher and only the settings
that are unset get a default here.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC day arithmetic, adaptive execution with
# skew-join splitting, and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# How many times its files' size a table is taken to have in memory.
FILE_COMPRESSION_CONF = "spark.sql.sources.fileCompressionFactor"
# Bytecode size up to which several steps of a plan are generated as one method.
METHOD_SIZE_CONF = "spark.sql.codegen.hugeMethodLimit"


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fiscalflow") -> SparkSession:
    """Return a session for local work, creating it if needed."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset.

    ``spark.checkpoint.dir`` names shared storage and is used as given, and a
    folder already set on the context stays. A local session without either
    gets a fresh folder under the system temporary directory; on a cluster
    that folder would differ per machine, so the job stops instead.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not current:
        if context.getCheckpointDir():
            return context.getCheckpointDir()
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="fiscalflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current


def plan_by_memory(spark: SparkSession) -> None:
    """Let the planner expect tables to be far larger in memory than their files, unless the session says otherwise.

    Spark sends a table through the driver to all executors if its files are
    small. Columns with few different values shrink a hundredfold in Parquet,
    so such a table could fill the driver. Joins now start as shuffles, and
    adaptive execution still broadcasts a side that it has measured as small.
    """
    if spark.conf.get(FILE_COMPRESSION_CONF, None) is None:
        spark.conf.set(FILE_COMPRESSION_CONF, "100")


def compile_wide_plans(spark: SparkSession) -> None:
    """Keep generated methods small enough for the JVM to compile, unless the session says otherwise.

    HotSpot never compiles a method above 8,000 bytes, and steps over dozens of
    columns exceed that. Spark then ran them interpreted for every row; with
    the limit known, it generates them as several small methods.
    """
    if spark.conf.get(METHOD_SIZE_CONF, None) is None:
        spark.conf.set(METHOD_SIZE_CONF, "8000")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for a stage table of this run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder on shared storage and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def case_sensitive(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """``df``, stored, with columns renamed to names that may differ only by case.

    Spark refuses to write such columns unless names are case-sensitive. That
    setting stays with a session of its own, which the result belongs to, so
    other work in the caller's session is not affected.
    """
    path = scratch_path(df.sparkSession, "case-sensitive")
    df.write.parquet(path)
    session = df.sparkSession.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session.read.schema(df.schema).parquet(path).withColumnsRenamed(dict(names))
