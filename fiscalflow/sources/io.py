"""Readers and writers for the raw exports and the stage tables.

Raw sources arrive as delimited text with every column a string; the same
tables may also sit in Parquet. Stage outputs are Snappy Parquet, written
once and read back, so later jobs start from a short lineage.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = "\t",
    encoding: str = "UTF-8",
    columns: Sequence[str] | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read a headed text file with every column as a string, optionally a subset.

    With ``line_breaks`` quoted values may hold line breaks, and a quote inside
    them is written twice; such a file cannot be split between tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if line_breaks:
        reader = reader.option("multiLine", True).option("escape", '"')
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def read_many(
    spark: SparkSession,
    paths: Sequence[str],
    sep: str = "\t",
    source_col: str | None = "archivo",
    aliases: Mapping[str, str] | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Stack several headed files by column name, tagging each row with its file.

    Each file is read on its own because a CSV read maps columns by position;
    the parts are then unioned by name, absent columns becoming null.
    """
    parts = []
    for p in paths:
        df = read_delimited(spark, p, sep=sep, line_breaks=line_breaks)
        if aliases:
            df = df.withColumnsRenamed({a: b for a, b in aliases.items() if a in df.columns})
        if source_col:
            df = df.withColumn(source_col, F.regexp_extract(F.col("_metadata.file_name"), r"([^/]+)$", 1))
        parts.append(df)
    return stack(parts)


def read_routed(
    spark: SparkSession,
    paths: Sequence[str],
    routes: Mapping[str, str],
    sep: str = "\t",
    aliases: Mapping[str, str] | None = None,
    kind_col: str = "kind",
    source_col: str = "archivo",
) -> DataFrame:
    """Read files whose record kind comes from the file name.

    ``routes`` maps a file-name prefix to a kind; the first matching prefix in
    the given order wins. ``aliases`` maps variant headers to one name.
    """
    df = read_many(spark, paths, sep=sep, source_col=source_col, aliases=aliases)
    kind = None
    for prefix, value in routes.items():
        cond = F.col(source_col).startswith(prefix)
        kind = F.when(cond, F.lit(value)) if kind is None else kind.when(cond, F.lit(value))
    return df.withColumn(kind_col, kind)


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all by name; columns absent from a part become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored Parquet table, only the needed columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_table(
    df: DataFrame,
    path: str,
    verify: bool = True,
    expected_rows: int | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as Snappy Parquet and return the table read back.

    The folder must not exist yet: nothing is ever overwritten or deleted.

    With ``verify`` the read-back columns must equal the written ones, and
    when ``expected_rows`` is given the stored row count must equal it (the
    count comes from the Parquet footers, not from re-running the plan).
    """
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark = df.sparkSession
    names = [f.name for f in df.schema.fields]
    writer.parquet(path)
    back = spark.read.parquet(path)
    if verify:
        got = [f.name for f in back.schema.fields]
        if sorted(names) != sorted(got):
            raise ValueError(f"written columns differ at {path}: {got} != {names}")
        if expected_rows is not None:
            n = back.count()
            if n != expected_rows:
                raise ValueError(f"{path} holds {n} rows, expected {expected_rows}")
    return back.select(*names)


def write_report(df: DataFrame, path: str) -> str:
    """Export audit rows or a summary table as headed CSV into the new folder ``path``."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Store rows as JSON lines in the new folder ``path``."""
    df.write.mode("errorifexists").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reload JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def manifest_json(spec: Mapping) -> str:
    """A feature manifest as text, for small fitted specifications."""
    return json.dumps(spec, indent=2, sort_keys=True)
