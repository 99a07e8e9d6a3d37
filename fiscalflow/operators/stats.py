"""Moment matrices, principal components and pairwise correlation.

Each Spark partition reduces its rows to small matrices (counts, sums and
cross products per pair of columns) inside ``mapInPandas``; the partial
matrices are summed element by element with a grouped aggregation. Only the
summed d x d matrices reach the driver, where the eigen-decomposition and the
per-pair formulas run; their size depends on the number of features, never on
the number of rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.operators.relational import value_ranks

# The partition reducers travel to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _moment_reducer(d: int, shift: list):
    shift_arr = np.asarray(shift, dtype=np.float64)

    def fn(batches):
        n = np.zeros((d, d))
        s = np.zeros((d, d))
        ss = np.zeros((d, d))
        xy = np.zeros((d, d))
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan) - shift_arr
            m = (~np.isnan(x)).astype(np.float64)
            z = np.where(m > 0, x, 0.0)
            n += m.T @ m
            s += z.T @ m
            ss += (z * z).T @ m
            xy += z.T @ z
        flat = np.concatenate([n.ravel(), s.ravel(), ss.ravel(), xy.ravel()])
        yield pd.DataFrame({"pos": np.arange(flat.size, dtype=np.int64), "val": flat})

    return fn


def _summed_moments(parts: DataFrame, d: int) -> dict:
    """The d x d matrices ``n``, ``s``, ``ss`` and ``xy``, summed over the partitions' flattened ones."""
    flat = np.zeros(4 * d * d)
    for r in parts.groupBy("pos").agg(F.sum("val").alias("val")).collect():
        flat[r["pos"]] = r["val"]
    return dict(zip(("n", "s", "ss", "xy"), flat.reshape(4, d, d)))


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> dict:
    """Pairwise-complete moment matrices of ``cols`` (nulls and NaN skipped pair by pair).

    Returns the d x d arrays ``n`` (rows where both columns are present),
    ``s`` (s[a, b] = sum of a over those rows), ``ss`` (sum of a squared) and
    ``xy`` (sum of a times b), all about a per-column shift (the column mean)
    that keeps the sums well conditioned, plus that ``shift``.
    """
    d = len(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = [float(means[f"m{i}"]) if means[f"m{i}"] is not None else 0.0 for i in range(d)]
    x = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = x.mapInPandas(_moment_reducer(d, shift), "pos long, val double")
    return {**_summed_moments(parts, d), "shift": np.asarray(shift)}


def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """(sample covariance with divisor n - 1, column means, n) of complete numeric columns."""
    m = pairwise_moments(df, cols)
    n = int(round(m["n"][0, 0])) if len(cols) else 0
    mean_shifted = np.diag(m["s"]) / max(n, 1)
    cov = (m["xy"] - n * np.outer(mean_shifted, mean_shifted)) / max(n - 1, 1)
    return cov, mean_shifted + m["shift"], n


def principal_components(df: DataFrame, cols: Sequence[str]) -> dict:
    """Eigenvalues (descending) and eigenvectors of the sample covariance matrix.

    Each eigenvector is signed so its largest-magnitude loading is positive.
    """
    cov, mean, n = covariance(df, cols)
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2.0)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order]
    for j in range(vecs.shape[1]):
        k = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[k, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return {"eigenvalues": vals, "vectors": vecs, "mean": mean, "n": n}


def projection(cols: Sequence[str], mean: Sequence[float], vector: Sequence[float]):
    """The centred coordinate of a row on one component, as a column expression."""
    out = None
    for c, m, v in zip(cols, mean, vector):
        term = (F.col(c) - F.lit(float(m))) * F.lit(float(v))
        out = term if out is None else out + term
    return out


def pearson_pairs(moments: dict, names: Sequence[str], min_rows: int = 3) -> list[tuple]:
    """(a, b, n, r) for every unordered pair a < b by name, from pairwise-complete moments.

    r is null with fewer than ``min_rows`` rows or a constant column.
    """
    n, s, ss, xy = moments["n"], moments["s"], moments["ss"], moments["xy"]
    idx = sorted(range(len(names)), key=lambda i: names[i])
    out = []
    for p, i in enumerate(idx):
        for j in idx[p + 1:]:
            k, r = _r_from_moments(n, s, ss, xy, i, j, min_rows)
            out.append((names[i], names[j], k, r))
    return out


# ---------------------------------------------------------------- Student-t tail


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def pearson_p_value(r: float | None, n: int) -> float | None:
    """Two-sided p-value of t = r sqrt((n - 2) / (1 - r^2)) on n - 2 degrees of freedom."""
    if r is None or n < 3:
        return None
    if abs(r) >= 1.0:
        return 0.0
    t = r * math.sqrt((n - 2) / (1.0 - r * r))
    return t_two_sided(t, n - 2)


# ---------------------------------------------------------------- rank correlation


def _rank_moment_reducer(pattern: list[int], reps: list[int]):
    """Rank sums and cross products of every pair of columns, over the rows where both are present.

    A row arrives as its list of (column, ranks): the value's rank among the
    rows where a column of each null pattern is present.
    """
    d, n_pat = len(pattern), len(reps)
    members = [np.flatnonzero(np.asarray(pattern) == p) for p in range(n_pat)]

    def fn(batches):
        n, s, ss, xy = np.zeros((4, d, d))
        for batch in batches:
            rows = batch.column(0)
            cells = rows.flatten()
            ranks = np.zeros((len(rows), d, n_pat))
            ranks[pc.list_parent_indices(rows).to_numpy(), cells.field("_ci").to_numpy()] = (
                cells.field("_r").flatten().to_numpy().reshape(-1, n_pat)
            )
            present = np.stack([ranks[:, r, q] > 0 for q, r in enumerate(reps)], axis=1).astype(np.float64)
            for p, in_p in enumerate(members):
                for q, in_q in enumerate(members):
                    x = ranks[:, in_p, q] * present[:, [q]]
                    y = ranks[:, in_q, p] * present[:, [p]]
                    block = np.ix_(in_p, in_q)
                    n[block] += present[:, p] @ present[:, q]
                    s[block] += x.sum(axis=0)[:, None]
                    ss[block] += (x * x).sum(axis=0)[:, None]
                    xy[block] += x.T @ y
        flat = np.concatenate([n.ravel(), s.ravel(), ss.ravel(), xy.ravel()])
        yield pa.RecordBatch.from_pydict({"pos": np.arange(flat.size, dtype=np.int64), "val": flat})

    return fn


def null_patterns(counts: np.ndarray) -> list[int]:
    """Pattern index per column: two columns share a pattern when they are null on exactly the same rows.

    Read from the pairwise non-null counts: masks are equal iff n[a, b] = n[a, a] = n[b, b].
    """
    d = counts.shape[0]
    pattern = [-1] * d
    reps: list[int] = []
    for a in range(d):
        for p, r in enumerate(reps):
            if counts[a, r] == counts[a, a] == counts[r, r]:
                pattern[a] = p
                break
        else:
            pattern[a] = len(reps)
            reps.append(a)
    return pattern


def _r_from_moments(n, s, ss, xy, a: int, b: int, min_rows: int):
    k = int(round(n[a, b]))
    if k < min_rows:
        return k, None
    ma, mb = s[a, b] / k, s[b, a] / k
    va, vb = ss[a, b] / k - ma * ma, ss[b, a] / k - mb * mb
    cov = xy[a, b] / k - ma * mb
    if va <= 1e-12 * max(ss[a, b] / k, 1e-300) or vb <= 1e-12 * max(ss[b, a] / k, 1e-300):
        return k, None
    return k, float(max(-1.0, min(1.0, cov / math.sqrt(va * vb))))


def ranked_cells(cells: DataFrame, ranks: DataFrame) -> DataFrame:
    """``cells`` with the ranks of their values, joined by a shuffle of both sides.

    The planner takes the cells for no larger than the table they unfold, and
    would collect all of them on the driver to broadcast them.
    """
    return cells.hint("merge").join(ranks, ["_ci", "_x"])


def spearman_pairs(df: DataFrame, cols: Sequence[str], key: str = "ID") -> list[tuple]:
    """Pairwise-complete Spearman correlation (average ranks for ties) for every pair a < b by name.

    For a pair, only rows where both columns are present count, and the
    ranks are taken within those rows. Columns that are null on the same rows
    form a pattern, so a value has one rank per pattern: its rank among the
    rows where that pattern's columns are present. All of them come from one
    pass over the value counts and travel as one array, so the shuffled rows
    are the table's non-null values, however many patterns there are.
    ``key`` must be unique.
    """
    if not cols:
        return []
    pattern = null_patterns(pairwise_moments(df, cols)["n"])
    reps = [pattern.index(p) for p in range(max(pattern) + 1)]
    x = [F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in cols]
    masks = [f"_m{q}" for q in range(len(reps))]
    cells = df.select(
        F.col(key).alias("_k"),
        *[x[r].isNotNull().cast("int").alias(m) for r, m in zip(reps, masks)],
        F.explode(F.array(*[F.struct(F.lit(i).alias("_ci"), v.alias("_x")) for i, v in enumerate(x)])).alias("_v"),
    ).select("_k", *masks, "_v.*").filter(F.col("_x").isNotNull())
    counts = cells.groupBy("_ci", "_x").agg(*[F.sum(m).alias(m) for m in masks])
    ranks = value_ranks(counts, ["_ci"], "_x", masks).select("_ci", "_x", F.array(*[f"{m}_rank" for m in masks]).alias("_r"))
    # A value that most rows share (often 0) makes a skewed join partition, which adaptive execution splits.
    rows = ranked_cells(cells.select("_k", "_ci", "_x"), ranks).groupBy("_k").agg(F.collect_list(F.struct("_ci", "_r")).alias("_row"))
    parts = rows.select("_row").mapInArrow(_rank_moment_reducer(pattern, reps), "pos long, val double")
    return pearson_pairs(_summed_moments(parts, len(cols)), cols, min_rows=2)
