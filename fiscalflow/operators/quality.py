"""Generic data-quality operators.

Each returns a small table (one row per bin, group, column or check) from
distributed aggregations; none of them brings rows of the input to the
driver. Extremes and totals that later expressions need are one-row
aggregates joined back to the rows, never Python values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.relational import quantiles
from fiscalflow.session import case_sensitive


def histogram(df: DataFrame, value: str, bins: int = 20, trim_at: float | None = None) -> DataFrame:
    """Equal-width bins from the minimum to the maximum of ``value`` (nulls skipped).

    The maximum falls in the last bin. With ``trim_at`` (for example 0.99),
    values above that type-7 quantile are dropped first. Returns (bin,
    lower, upper, n) for bins 1..``bins``, empty bins included.
    """
    d = df.select(F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    if trim_at is not None:
        cut = quantiles(d, [], "_x", {"_cut": trim_at}, method="type7").select("_cut")
        d = d.crossJoin(F.broadcast(cut)).filter(F.col("_x") <= F.col("_cut")).drop("_cut")
    rng = d.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    raw_bin = F.when(width > 0, F.floor(F.try_divide(F.col("_x") - F.col("_lo"), width)) + 1).otherwise(F.lit(1))
    counts = d.crossJoin(F.broadcast(rng)).withColumn("bin", F.least(raw_bin, F.lit(bins)).cast("int")).groupBy("bin").agg(
        F.count("*").alias("n")
    )
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).cast("double").alias("lower"),
        (F.col("_lo") + F.col("bin") * width).cast("double").alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def describe_shape(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Count, mean, sample sd, skewness in both conventions and non-excess kurtosis per group.

    g1 is the population skewness; G1 = g1 sqrt(n (n - 1)) / (n - 2) is the
    sample-adjusted one; kurtosis is the population value plus 3.
    """
    g = df.groupBy(*by).agg(
        F.count(value).cast("bigint").alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
        F.skewness(value).alias("g1"), F.kurtosis(value).alias("_k"),
    )
    n = F.col("n")
    shape = g.select(
        *by, "n", "mean", "sd", "g1",
        F.when(n > 2, F.try_divide(F.col("g1") * F.sqrt(n * (n - 1)), n - 2)).alias("_adjusted"),
        (F.col("_k") + 3).alias("kurtosis"),
    )
    return case_sensitive(shape, {"_adjusted": "G1"})


def duplicate_conflicts(df: DataFrame, keys: Sequence[str], status: str) -> DataFrame:
    """Keys recorded more than once: row count, distinct statuses (null counted as a value), conflict mark."""
    marked = F.when(F.col(status).isNull(), F.lit(None).cast("string")).otherwise(F.col(status).cast("string"))
    g = df.groupBy(*keys).agg(
        F.count("*").cast("bigint").alias("n_filas"),
        (F.count_distinct(marked) + F.max(F.col(status).isNull().cast("int"))).cast("bigint").alias("n_estados"),
    )
    return g.filter(F.col("n_filas") > 1).withColumn("conflicto", (F.col("n_estados") > 1).cast("int"))


def reconcile(detail: DataFrame, rollup: DataFrame, measures: Mapping[str, tuple[str, str]], tol: float = 1e-6) -> DataFrame:
    """Control totals of a roll-up against its detail rows.

    ``measures`` maps a name to (roll-up column, detail column). One row per
    measure with both totals, their difference and ok = 1 when
    |difference| <= tol * max(1, |detail total|).
    """
    # Totals are summed as decimals (to a millionth), so they do not depend on summation order.
    dec = "decimal(38,6)"
    a = rollup.agg(*[F.coalesce(F.sum(F.col(r).cast(dec)), F.lit(0).cast(dec)).alias(f"p{i}") for i, (r, _) in enumerate(measures.values())])
    b = detail.agg(*[F.coalesce(F.sum(F.col(d).cast(dec)), F.lit(0).cast(dec)).alias(f"r{i}") for i, (_, d) in enumerate(measures.values())])
    both = a.crossJoin(b)
    entries = [
        F.struct(F.lit(name).alias("medida"), F.col(f"p{i}").alias("total_panel"), F.col(f"r{i}").alias("total_retornos"))
        for i, name in enumerate(measures)
    ]
    long = both.select(F.explode(F.array(*entries)).alias("s")).select("s.*")
    diff = F.col("total_panel") - F.col("total_retornos")
    return long.select(
        "medida",
        F.col("total_panel").cast("double").alias("total_panel"),
        F.col("total_retornos").cast("double").alias("total_retornos"),
        diff.cast("double").alias("diferencia"),
        (F.abs(diff) <= F.lit(tol) * F.greatest(F.lit(1.0), F.abs("total_retornos"))).cast("int").alias("ok"),
    )


def order_check(df: DataFrame, first: str, second: str, labels=("consistente", "inconsistente", "desconocido")) -> DataFrame:
    """Class rows by whether ``second`` is on or after ``first`` (unknown when either is null), with the median day gap."""
    ok, bad, unknown = labels
    a, b = F.col(first), F.col(second)
    clase = F.when(a.isNull() | b.isNull(), F.lit(unknown)).when(b >= a, F.lit(ok)).otherwise(F.lit(bad))
    d = df.select(clase.alias("clase"), F.datediff(b, a).cast("double").alias("gap"))
    counts = d.groupBy("clase").agg(F.count("*").cast("bigint").alias("n"))
    med = quantiles(d.filter(F.col("clase") != unknown), ["clase"], "gap", {"gap_mediana": 0.5}, method="type7").drop("n")
    return counts.join(med, "clase", "left").select("clase", "n", "gap_mediana")


def quarantine(df: DataFrame, keep: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, set_aside): rows where ``keep`` is true, and every other row (a null test sets the row aside)."""
    marked = df.withColumn("_keep", F.coalesce(keep, F.lit(False)))
    return marked.filter("_keep").drop("_keep"), marked.filter(~F.col("_keep")).drop("_keep")


def check_contract(
    df: DataFrame,
    key: Sequence[str] | None = None,
    n_rows: int | None = None,
    required: Sequence[str] = (),
    finite: Sequence[str] = (),
) -> dict:
    """Check a table: unique key, row count, required columns, no NaN or infinity in ``finite``.

    Returns the measured figures; raises ValueError listing every failed check.
    """
    missing = [c for c in list(required) + list(finite) if c not in df.columns]
    aggs = [F.count("*").alias("rows")]
    if key:
        aggs.append(F.count_distinct(F.struct(*[F.col(k) for k in key])).alias("keys"))
    for i, c in enumerate(c for c in finite if c in df.columns):
        x = F.col(c).cast("double")
        aggs.append(F.count_if(F.isnan(x) | (F.abs(x) == float("inf"))).alias(f"bad{i}"))
    row = df.agg(*aggs).first().asDict()
    problems = []
    if missing:
        problems.append(f"missing columns {missing}")
    if key and row["keys"] != row["rows"]:
        problems.append(f"key {list(key)} repeats ({row['rows'] - row['keys']} extra rows)")
    if n_rows is not None and row["rows"] != n_rows:
        problems.append(f"{row['rows']} rows, expected {n_rows}")
    bad = {c: row[f"bad{i}"] for i, c in enumerate(c for c in finite if c in df.columns) if row[f"bad{i}"]}
    if bad:
        problems.append(f"non-finite values {bad}")
    if problems:
        raise ValueError("; ".join(problems))
    return row


def funnel(stages: Sequence[tuple[str, DataFrame]], key: str) -> DataFrame:
    """Rows and distinct keys left after each named stage, in order (etapa 1, 2, ...)."""
    parts = [
        df.agg(F.count("*").cast("bigint").alias("n_filas"), F.count_distinct(key).cast("bigint").alias("n_contribuyentes")).select(
            F.lit(i).alias("etapa"), F.lit(name).alias("nombre"), "n_filas", "n_contribuyentes"
        )
        for i, (name, df) in enumerate(stages, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def redundant_pairs(corr: DataFrame, value: str = "rho", threshold: float = 0.8, dropped: Sequence[str] = ()) -> DataFrame:
    """Pairs with |value| >= threshold, strongest first, marking which side is in ``dropped``."""
    drop = F.array(*[F.lit(c) for c in dropped]) if dropped else F.array().cast("array<string>")
    return corr.filter(F.abs(F.col(value)) >= threshold).select(
        "feature_a", "feature_b", "n", value,
        F.array_contains(drop, F.col("feature_a")).cast("int").alias("descarta_a"),
        F.array_contains(drop, F.col("feature_b")).cast("int").alias("descarta_b"),
    ).orderBy(F.desc(F.abs(value)), "feature_a", "feature_b")
