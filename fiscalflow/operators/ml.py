"""Feature preparation, K-means and cluster-validity operators.

Fitted statistics (medians, caps, means, deviations, centroids) are small:
one value per feature or per cluster. They are computed by distributed
aggregations, brought to the driver as parameters and applied back as
literal-valued column expressions, so every row-level step stays inside
whole-stage code generation.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.expr import clamp, log1p_pos
from fiscalflow.operators.relational import quantiles

# The K-means pass functions travel to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ---------------------------------------------------------------- fitted column statistics


def column_quantiles(df: DataFrame, cols: Sequence[str], ps: Mapping[str, float], method: str = "type7") -> dict:
    """Exact quantiles of several columns in one distributed pass: {column: {name: value}}.

    The columns are unpivoted and :func:`quantiles` runs grouped by column, so
    no column is sorted in one task. The result has one row per column.
    """
    if not cols:
        return {}
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("_var"), F.col(c).cast("double").alias("_val")) for c in cols])).alias("_kv")
    ).select("_kv._var", "_kv._val")
    rows = quantiles(long, ["_var"], "_val", ps, method=method).collect()
    out = {c: {k: None for k in ps} for c in cols}
    for r in rows:
        out[r["_var"]] = {k: r[k] for k in ps}
    return out


def impute(df: DataFrame, zero_cols: Sequence[str], median_cols: Sequence[str]) -> tuple[DataFrame, dict]:
    """Fill nulls with 0 in ``zero_cols`` and with the column median in ``median_cols``.

    Returns the filled frame and the fitted medians. A column with no value
    at all gets median 0.
    """
    med = {c: (v["m"] if v["m"] is not None else 0.0) for c, v in column_quantiles(df, median_cols, {"m": 0.5}).items()}
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in zero_cols}
    fills.update({c: F.coalesce(F.col(c).cast("double"), F.lit(float(med[c]))) for c in median_cols})
    return df.withColumns(fills), med


def fit_caps(df: DataFrame, quantile_by_col: Mapping[str, float]) -> dict:
    """Upper caps at the given quantile of each column (non-null values, linear interpolation)."""
    caps = {}
    by_p: dict[float, list[str]] = {}
    for c, p in quantile_by_col.items():
        if c in df.columns:
            by_p.setdefault(p, []).append(c)
    for p, cols in by_p.items():
        for c, v in column_quantiles(df, cols, {"q": p}).items():
            caps[c] = v["q"]
    return caps


def cap(df: DataFrame, caps: Mapping[str, float | None]) -> DataFrame:
    """Limit each column to its cap from above; null stays null, a null cap leaves the column."""
    return df.withColumns({c: clamp(c, None, v) for c, v in caps.items() if v is not None and c in df.columns})


def log_transform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """ln(1 + max(x, 0)) for each column; null stays null."""
    return df.withColumns({c: log1p_pos(c) for c in cols})


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> dict:
    """Mean and population standard deviation of each column, in one aggregation."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"] or 0.0, row[f"s_{i}"] or 0.0) for i, c in enumerate(cols)}


def standardize(df: DataFrame, params: Mapping[str, tuple]) -> DataFrame:
    """z-score with the population deviation; a constant column becomes 0."""
    out = {}
    for c, (m, s) in params.items():
        out[c] = F.lit(0.0) if not s else (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(out)


# ---------------------------------------------------------------- K-means


@dataclass
class KMeansFit:
    """The best K-means start: centroids in input-feature order, sizes, inertia and iterations."""

    k: int
    centroids: list
    sizes: list
    inertia: float
    iterations: int
    seed: int
    # Per cluster of the final assignment: coordinate sums, squared and plain distance sums to the centroid.
    sums: list | None = None
    sq_dist: list | None = None
    dist: list | None = None


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack feature columns into one MLlib vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def kmeans_best(
    vectors: DataFrame,
    k: int,
    starts: int = 20,
    max_iter: int = 500,
    seed: int = 42,
    features: str = "features",
) -> KMeansFit:
    """Best of ``starts`` MLlib K-means fits (seeds seed, seed+1, ...) by inertia.

    Each fit runs Lloyd iterations until no centroid moves (tolerance 0) or
    ``max_iter``; so at convergence every centroid is the mean of its
    members and every row's centroid is its nearest. ``vectors`` should be
    persisted by the caller: every start rescans it.
    """
    best = None
    for i in range(starts):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, featuresCol=features, initMode="k-means||").fit(vectors)
        summary = model.summary
        cost = float(summary.trainingCost)
        if best is None or cost < best[0]:
            best = (cost, model, seed + i, int(summary.numIter), list(summary.clusterSizes))
    cost, model, used_seed, iters, sizes = best
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    return KMeansFit(k=k, centroids=centroids, sizes=sizes, inertia=cost, iterations=iters, seed=used_seed)


def relabel_by_size(fit: KMeansFit) -> KMeansFit:
    """Number clusters by descending size; ties by the smaller first centroid coordinate."""
    order = sorted(range(fit.k), key=lambda j: (-fit.sizes[j], fit.centroids[j][0]))
    def reorder(v):
        return None if v is None else [v[j] for j in order]

    return KMeansFit(
        k=fit.k,
        centroids=[fit.centroids[j] for j in order],
        sizes=[fit.sizes[j] for j in order],
        inertia=fit.inertia,
        iterations=fit.iterations,
        seed=fit.seed,
        sums=reorder(fit.sums),
        sq_dist=reorder(fit.sq_dist),
        dist=reorder(fit.dist),
    )


def _nearest_pass(centres: np.ndarray, cols: list, label: str, dist: str, given: str | None):
    def fn(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            if given is None:
                lab = _sq_dist(x, centres).argmin(axis=1) if len(x) else np.zeros(0, dtype=int)
            else:
                lab = pdf[given].to_numpy().astype(int)
            diff = x - centres[lab] if len(x) else np.zeros((0, centres.shape[1]))
            out = pdf.drop(columns=cols if given is None else [*cols, given])
            out[label] = lab.astype(np.int32)
            out[dist] = np.sqrt((diff * diff).sum(axis=1))
            yield out

    return fn


def assign_nearest(df: DataFrame, cols: Sequence[str], centroids: Sequence[Sequence[float]], label: str = "cluster", dist: str = "dist_centroide") -> DataFrame:
    """Label each row with its nearest centroid (lowest index on ties) and its Euclidean distance.

    The centroids are a small array captured by the task; rows stream through
    in Arrow batches and are compared with every centroid at once, with no
    join or shuffle.
    """
    cols = list(cols)
    source = df.drop(*[c for c in (label, dist) if c in df.columns and c not in cols])
    keep = [f for f in source.schema.fields if f.name not in cols]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keep] + [f"`{label}` int", f"`{dist}` double"])
    return source.mapInPandas(_nearest_pass(np.asarray(centroids, dtype=np.float64), cols, label, dist, None), schema)


def distance_to_own_centroid(df: DataFrame, cols: Sequence[str], centroids: Sequence[Sequence[float]], label: str, dist: str = "_dist") -> DataFrame:
    """Euclidean distance of each row to the centroid of its given label (labels index ``centroids``)."""
    cols = list(cols)
    source = df.drop(dist) if dist in df.columns and dist not in cols else df
    keep = [f for f in source.schema.fields if f.name not in cols and f.name != label]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keep] + [f"`{label}` int", f"`{dist}` double"])
    return source.mapInPandas(_nearest_pass(np.asarray(centroids, dtype=np.float64), cols, label, dist, label), schema)


def centroids_of(df: DataFrame, cols: Sequence[str], label: str = "cluster") -> DataFrame:
    """Cluster means and sizes: one row per label."""
    return df.groupBy(label).agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols])


# ---------------------------------------------------------------- validity indices


def davies_bouldin(df: DataFrame, cols: Sequence[str], label: str = "cluster") -> float | None:
    """Mean over clusters of the largest (s_i + s_j) / d(c_i, c_j); s = mean distance to the centroid."""
    cents = {r[label]: [r[c] for c in cols] for r in centroids_of(df, cols, label).collect()}
    if len(cents) < 2:
        return None
    labs = sorted(cents)
    index = {lab: i for i, lab in enumerate(labs)}
    mapping = F.create_map(*[e for lab in labs for e in (F.lit(lab), F.lit(index[lab]))])
    indexed = df.select(*cols, mapping[F.col(label)].cast("int").alias("_li"))
    dists = distance_to_own_centroid(indexed, cols, [cents[lab] for lab in labs], "_li")
    s_by_index = {r["_li"]: r["s"] for r in dists.groupBy("_li").agg(F.avg("_dist").alias("s")).collect()}
    s = {lab: s_by_index[index[lab]] for lab in labs}
    total = 0.0
    for i in labs:
        worst = 0.0
        for j in labs:
            if i == j:
                continue
            d = sum((a - b) ** 2 for a, b in zip(cents[i], cents[j])) ** 0.5
            worst = max(worst, float("inf") if d == 0 else (s[i] + s[j]) / d)
        total += worst
    return total / len(labs)


def calinski_harabasz(df: DataFrame, cols: Sequence[str], label: str = "cluster") -> float | None:
    """(between SS / (k - 1)) / (within SS / (n - k))."""
    agg = df.groupBy(label).agg(
        F.count("*").alias("n"),
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.var_pop(c).alias(f"v_{i}") for i, c in enumerate(cols)],
    ).collect()
    k = len(agg)
    n = sum(r["n"] for r in agg)
    if k < 2 or n <= k:
        return None
    grand = [sum(r["n"] * r[f"m_{i}"] for r in agg) / n for i in range(len(cols))]
    between = sum(r["n"] * sum((r[f"m_{i}"] - grand[i]) ** 2 for i in range(len(cols))) for r in agg)
    within = sum(r["n"] * sum((r[f"v_{i}"] or 0.0) for i in range(len(cols))) for r in agg)
    if within == 0:
        return None
    return (between / (k - 1)) / (within / (n - k))


def adjusted_rand(df: DataFrame, a: str, b: str) -> float | None:
    """Adjusted Rand index between two labelings of the same rows."""
    cells = df.groupBy(a, b).agg(F.count("*").alias("n"))
    row = cells.agg(
        F.sum(F.col("n") * (F.col("n") - 1) / 2.0).alias("s_ij"),
        F.sum("n").alias("n"),
    ).first()
    sa = cells.groupBy(a).agg(F.sum("n").alias("m")).agg(F.sum(F.col("m") * (F.col("m") - 1) / 2.0)).first()[0]
    sb = cells.groupBy(b).agg(F.sum("n").alias("m")).agg(F.sum(F.col("m") * (F.col("m") - 1) / 2.0)).first()[0]
    n = row["n"]
    if not n or n < 2:
        return None
    expected = sa * sb / (n * (n - 1) / 2.0)
    maximum = (sa + sb) / 2.0
    if maximum == expected:
        return 1.0
    return (row["s_ij"] - expected) / (maximum - expected)


# ---------------------------------------------------------------- fused multi-start K-means
#
# All starts advance together: every pass over the data assigns each row to
# its nearest centroid under every start and returns, per start and cluster,
# the count, the coordinate sums and the squared-distance cost. A pass is one
# mapInPandas job whose output is starts x k x (d + 3) numbers, so the number
# of Spark jobs is the iteration count of the slowest start, not the sum over
# starts. Seeding is k-means++ for every start at once: the next centre of a
# start is drawn with probability proportional to the squared distance to its
# chosen centres, by an exponential race (each row draws -ln(u) / w and the
# least key wins), which needs only a per-partition minimum.


def _uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from row IDs and a salt (splitmix64 finaliser)."""
    z = ids.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances between rows of x (n x d) and centres c (m x d), clipped at 0."""
    d2 = (x * x).sum(1)[:, None] + (c * c).sum(1)[None, :] - 2.0 * x @ c.T
    return np.maximum(d2, 0.0)


def _seed_pass(centres: list, seed: int, step: int, d: int):
    """One k-means++ step for every start: the winning row of each start's race."""

    def fn(batches):
        best_key = {}
        best_row = {}
        for pdf in batches:
            ids = pdf["_id"].to_numpy()
            x = pdf.drop(columns=["_id"]).to_numpy(dtype=np.float64)
            for s, cs in enumerate(centres):
                w = np.ones(len(ids)) if not cs else _sq_dist(x, np.asarray(cs)).min(axis=1)
                u = _uniform(ids, (seed + s) * 1_000_003 + step)
                with np.errstate(divide="ignore"):
                    key = np.where(w > 0, -np.log(u) / w, np.inf)
                i = int(np.argmin(key))
                if np.isfinite(key[i]) and key[i] < best_key.get(s, np.inf):
                    best_key[s] = float(key[i])
                    best_row[s] = x[i].tolist()
        for s in best_key:
            yield pd.DataFrame({"s": [s], "key": [best_key[s]], "v": [best_row[s]]})

    return fn


def _lloyd_pass(centres: list[np.ndarray]):
    """Per centre of every run: rows, squared and plain distance sums, and coordinate sums of the rows nearest to it."""
    flat, ends = np.concatenate(centres), np.cumsum([0, *map(len, centres)])

    def fn(batches):
        totals = np.zeros((len(flat), flat.shape[1] + 3))
        for pdf in batches:
            x = pdf.drop(columns=["_id"]).to_numpy(dtype=np.float64)
            if len(x) == 0:
                continue
            d2, every = _sq_dist(x, flat), np.arange(len(x))
            values = np.concatenate([np.ones((len(x), 3)), x], axis=1)
            for low, high in zip(ends, ends[1:]):
                nearest = d2[:, low:high].argmin(axis=1)
                values[:, 1] = d2[every, low + nearest]
                values[:, 2] = np.sqrt(values[:, 1])
                members = np.zeros((high - low, len(x)))
                members[nearest, every] = 1.0
                totals[low:high] += members @ values
        yield pd.DataFrame({"pos": np.arange(totals.size, dtype=np.int64), "val": totals.ravel()})

    return fn


def _pass_totals(rows: DataFrame, centres: list[np.ndarray]) -> list[np.ndarray]:
    """The totals of ``_lloyd_pass`` over all rows, one array per run."""
    width = centres[0].shape[1] + 3
    flat = np.zeros(sum(map(len, centres)) * width)
    for r in rows.mapInPandas(_lloyd_pass(centres), "pos long, val double").groupBy("pos").agg(F.sum("val").alias("val")).collect():
        flat[r["pos"]] = r["val"]
    return np.split(flat.reshape(-1, width), np.cumsum([len(c) for c in centres])[:-1])


def kmeans_sweep(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    ks: Sequence[int],
    starts: int = 20,
    max_iter: int = 500,
    seed: int = 42,
    rel_tol: float = 1e-12,
) -> list[KMeansFit]:
    """For each K the best of ``starts`` K-means runs (k-means++ seeding, Lloyd iterations) by inertia.

    The runs of all K share every pass over the data, so the number of passes
    is that of the slowest run. A run stops when no centroid coordinate moves
    by more than ``rel_tol`` relative to its size (so at the end every
    centroid is the mean of its members and every row sits at its nearest
    centroid) or after ``max_iter`` iterations. An empty cluster keeps its
    previous centroid. The caller should persist ``df``: every pass rescans it.
    """
    d = len(cols)
    rows = df.select(F.col(key).cast("bigint").alias("_id"), *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    # The first k seeds of a start serve as its seeds for every K.
    seeds: list[list] = [[] for _ in range(starts)]
    for step in range(max(ks)):
        parts = rows.mapInPandas(_seed_pass(seeds, seed, step, d), "s int, key double, v array<double>")
        won = parts.groupBy("s").agg(F.min_by("v", "key").alias("v")).collect()
        got = {r["s"]: list(r["v"]) for r in won}
        for s in range(starts):
            if s in got:
                seeds[s].append(got[s])
            else:
                # No row left with positive distance: repeat the last centre.
                seeds[s].append(list(seeds[s][-1]) if seeds[s] else [0.0] * d)
    centres = [np.asarray(seeds[s][:k], dtype=np.float64) for k in ks for s in range(starts)]
    active, iters = list(range(len(centres))), [0] * len(centres)
    for _ in range(max_iter):
        if not active:
            break
        moving = []
        for run, totals in zip(active, _pass_totals(rows, [centres[run] for run in active])):
            old, count = centres[run], totals[:, :1]
            centres[run] = np.where(count > 0, totals[:, 3:] / np.maximum(count, 1.0), old)
            iters[run] += 1
            if np.abs(centres[run] - old).max() > rel_tol * (1.0 + np.abs(old).max()):
                moving.append(run)
        active = moving
    final = _pass_totals(rows, centres)
    fits = []
    for i, k in enumerate(ks):
        best = min(range(i * starts, (i + 1) * starts), key=lambda run: final[run][:, 1].sum())
        count, squared, plain, sums = final[best][:, 0], final[best][:, 1], final[best][:, 2], final[best][:, 3:]
        fits.append(KMeansFit(
            k=k,
            centroids=centres[best].tolist(),
            sizes=[int(round(v)) for v in count],
            inertia=float(squared.sum()),
            iterations=iters[best],
            seed=seed + best - i * starts,
            sums=sums.tolist(),
            sq_dist=squared.tolist(),
            dist=plain.tolist(),
        ))
    return fits


def kmeans_fused(df: DataFrame, key: str, cols: Sequence[str], k: int, starts: int = 20, max_iter: int = 500, seed: int = 42) -> KMeansFit:
    """Best of ``starts`` K-means runs for one K."""
    return kmeans_sweep(df, key, cols, [k], starts, max_iter, seed)[0]


def indices_from_fit(fit: KMeansFit) -> tuple[float | None, float | None]:
    """(Davies-Bouldin, Calinski-Harabasz) of a fit's final assignment, from its per-cluster totals.

    Uses the cluster means (coordinate sums / sizes); empty clusters are
    left out. Needs no further pass over the data.
    """
    n = np.asarray(fit.sizes, dtype=np.float64)
    keep = n > 0
    if keep.sum() < 2:
        return None, None
    n = n[keep]
    means = np.asarray(fit.sums, dtype=np.float64)[keep] / n[:, None]
    s = np.asarray(fit.dist, dtype=np.float64)[keep] / n
    k, total = len(n), n.sum()
    grand = (means * n[:, None]).sum(axis=0) / total
    between = float((n * ((means - grand) ** 2).sum(axis=1)).sum())
    within = float(np.asarray(fit.sq_dist, dtype=np.float64)[keep].sum())
    ch = None if within == 0 or total <= k else float((between / (k - 1)) / (within / (total - k)))
    sep = np.sqrt(((means[:, None, :] - means[None, :, :]) ** 2).sum(-1))
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (s[:, None] + s[None, :]) / sep
    np.fill_diagonal(ratio, -np.inf)
    db = float(np.max(ratio, axis=1).mean())
    return db, ch
