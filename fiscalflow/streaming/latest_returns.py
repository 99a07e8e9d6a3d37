"""Latest VAT return per taxpayer and period, maintained from a stream of returns.

Returns arrive as files. Each micro-batch is typed like the batch ingest and
folded into a streaming aggregation whose state (kept in the checkpoint)
holds, per (taxpayer, fiscal year, from-month, to-month), the best return
seen so far: a dated return beats an undated one, a later receipt date beats
an earlier one, an amended return beats an original on the same date, and a
hash of the whole row settles any remaining tie, so the answer does not
depend on arrival order and exact repeats count once.

Every micro-batch's changed keys are upserted into the latest-return table:
the batch writes its rows under its own batch folder (a replay after a
failure adds an identical attempt beside the first; nothing is overwritten),
and readers keep, per key, the row of the highest batch. A stopped job
restarts from its checkpoint without losing or repeating a key. ``compact``
writes the table as one new snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.plans.context import Workspace
from fiscalflow.sources.ingest import VAT_BOXES, ingest_vat_returns

KEY = ("numero_identificacion", "anio_fiscal", "mes_desde", "mes_hasta")
BATCH_COL = "lote"
ATTEMPT_COL = "intento"
# Compressed size of the files that one micro-batch reads.
BATCH_BYTES = 4 << 30
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def output_columns(columns: list[str]) -> list[str]:
    """Key, receipt date, amendment mark and every numeric box present."""
    return [*KEY, "fecha_recepcion", "sustitutiva_original", *[b for b in VAT_BOXES if b in columns]]


def priority(columns: list[str]):
    """Ordering of candidate returns for one key: greater wins."""
    return F.struct(
        F.col("fecha_recepcion").isNotNull().alias("_dated"),
        F.col("fecha_recepcion").alias("_date"),
        (F.col("sustitutiva_original") == "S").alias("_amended"),
        F.xxhash64(*[F.col(c) for c in columns]).alias("_h"),
    )


def latest_by_key(typed: DataFrame) -> DataFrame:
    """The winning return per key (works on a batch or a streaming frame)."""
    cols = output_columns(typed.columns)
    payload = [c for c in cols if c not in KEY]
    best = typed.groupBy(*KEY).agg(F.max_by(F.struct(*payload), priority(cols)).alias("_best"))
    return best.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _upsert_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch holds the same rows, so a second attempt is harmless to readers.
        batch.write.mode("errorifexists").parquet(f"{table_path}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={uuid.uuid4().hex}")

    return write


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (file or folder).

    A file source given a plain path treats it as a folder of arriving files;
    as a glob it also accepts a single file, and a folder still has its files
    listed.
    """
    p = path.rstrip("/")
    last = p[-1]
    return p if not last.isalnum() else f"{p[:-1]}[{last}]"


def start_latest_returns(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source_path`` into the latest-return table; returns the StreamingQuery.

    A micro-batch takes all waiting files up to ``BATCH_BYTES``, so that its
    work spreads over all cores and a folder of many files does not need as
    many batches; ``files_per_trigger`` sets a number of files instead.

    The state holds one best return per key, so it grows with the number of
    taxpayer periods; when the session uses the default heap-backed store,
    the RocksDB store is chosen instead so the state lives on local disk.
    """
    if spark.conf.get(STATE_STORE_CONF, HEAP_STORE) == HEAP_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STORE)
    schema = spark.read.parquet(source_path).schema
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(schema).option(*limit).parquet(exact_glob(source_path))
    latest = latest_by_key(ingest_vat_returns(stream))
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_upsert_batch(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest-return table: per key, the row written by the highest batch."""
    df = spark.read.parquet(table_path)
    payload = [c for c in df.columns if c not in KEY and c not in (BATCH_COL, ATTEMPT_COL)]
    best = df.groupBy(*KEY).agg(F.max_by(F.struct(*payload), F.col(BATCH_COL)).alias("_best"))
    return best.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in payload])


def compact(spark: SparkSession, table_path: str, snapshot_path: str) -> DataFrame:
    """Write the upserted batches as one new snapshot (one row per key) under ``snapshot_path``."""
    target = f"{snapshot_path.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    read_latest(spark, table_path).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def vat_returns_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the folder's VAT returns until caught up and return the latest-return table."""
    ws = Workspace.of(spark, root)
    table = ws.stage_path("vat_latest_table")
    query = start_latest_returns(spark, ws.raw_path("vat_returns"), table, ws.stage_path("vat_latest_checkpoint"))
    query.awaitTermination()
    cols = output_columns(spark.read.parquet(ws.raw_path("vat_returns")).columns)
    return read_latest(spark, table).select(*cols)
