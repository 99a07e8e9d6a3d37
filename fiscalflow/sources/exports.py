"""Loading delimited text exports into stored tables, with totals that show whether a value was lost or changed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.sources.io import read_many, stack, write_table


def load_exports(spark: SparkSession, exports: Mapping[str, Sequence[str]], new_path: Callable[[str], str], sep: str = "\t") -> dict[str, DataFrame]:
    """Store each table of text exports as read, every column a string, and return the stored tables.

    ``exports`` names the files or folders of each table; those of one table
    may order their columns differently. Quoted values may hold separators,
    quotes and line breaks, so a file is read by one task: export large tables
    as many files. ``new_path`` gives a fresh folder for a table.
    """
    return {
        name: write_table(read_many(spark, paths, sep=sep, source_col=None, line_breaks=True), new_path(name))
        for name, paths in exports.items()
    }


def column_totals(table: DataFrame) -> DataFrame:
    """Per column the table's rows, and the count, distinct count and characters of values neither null nor empty.

    Equal values are counted before they are shuffled, so one that most rows share costs no more than a rare one.
    """
    spark = table.sparkSession
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(f"`{c}`").cast("string").alias("v")) for c in table.columns]))
    values = table.select(cells.alias("c")).groupBy("c.columna", "c.v").agg(F.count("*").alias("n"))
    held = F.length("v") > 0
    totals = values.groupBy("columna").agg(
        F.sum("n").alias("n_filas"),
        F.sum(F.when(held, F.col("n"))).alias("n_valores"),
        F.count_if(held).alias("n_distintos"),
        F.sum(F.when(held, F.col("n") * F.length("v"))).alias("n_caracteres"),
    )
    # A table without rows still lists its columns.
    return spark.createDataFrame([(c,) for c in table.columns], "columna string").join(totals, "columna", "left").fillna(0)


def export_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The column totals of several tables, by ``tabla`` and ``columna``."""
    return stack([column_totals(df).select(F.lit(name).alias("tabla"), "*") for name, df in tables.items()])
