"""Clustering operators against hand-worked values and NumPy brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from fiscalflow.operators import ml


def line(spark, xs, labels=None):
    rows = [(i + 1, float(x), labels[i] if labels else 0) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "ID long, x double, cluster int")


def test_adjusted_rand_examples(spark):
    df = spark.createDataFrame([(0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1)], "a int, b int, c int")
    assert abs(ml.adjusted_rand(df, "a", "b") - 1.0) < 1e-12
    assert abs(ml.adjusted_rand(df, "a", "c") + 0.5) < 1e-12


def test_kmeans_laws(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(loc=c, scale=0.3, size=(40, 2)) for c in ((0, 0), (4, 0), (0, 4))])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)], "ID long, a double, b double")
    fit = ml.relabel_by_size(ml.kmeans_best(ml.assemble(df, ["a", "b"]), 3, starts=3, max_iter=100, seed=42))
    lab = ml.assign_nearest(df, ["a", "b"], fit.centroids)
    got = {r["ID"]: r["cluster"] for r in lab.collect()}
    assignment = np.array([got[i] for i in range(len(pts))])
    cents = np.array(fit.centroids)
    # Each centroid is the mean of its members, every row sits at its nearest centroid.
    for j in range(3):
        assert np.allclose(pts[assignment == j].mean(axis=0), cents[j], atol=1e-9)
    nearest = np.argmin(((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1), axis=1)
    assert (nearest == assignment).all()
    inertia = ((pts - cents[assignment]) ** 2).sum()
    assert abs(inertia - fit.inertia) < 1e-6 * max(1.0, inertia)
    assert fit.sizes == sorted(fit.sizes, reverse=True)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    params = ml.fit_standardizer(df, ["a", "b"])
    out = ml.standardize(df, params).collect()
    assert [r["a"] for r in out] == [-1.0, 1.0] and [r["b"] for r in out] == [0.0, 0.0]


def test_pearson_pairwise_complete_and_p_value(spark):
    from fiscalflow.operators.stats import pairwise_moments, pearson_p_value, pearson_pairs

    rows = [(1.0, 2.0, 1.0), (2.0, 4.1, None), (3.0, 5.9, 3.0), (4.0, 8.2, 1.0), (5.0, None, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(a, b): (n, r) for a, b, n, r in pearson_pairs(pairwise_moments(df, ["a", "b", "c"]), ["a", "b", "c"])}
    for (x, y), (n, r) in got.items():
        pairs = [(row[ord(x) - 97], row[ord(y) - 97]) for row in rows if row[ord(x) - 97] is not None and row[ord(y) - 97] is not None]
        assert n == len(pairs)
        ref = np.corrcoef(np.array(pairs).T)[0, 1]
        assert abs(r - ref) < 1e-9
    # r = 0.5 on 10 rows: t = 1.633, two-sided p = 0.1411 (Student t, 8 degrees of freedom).
    assert abs(pearson_p_value(0.5, 10) - 0.14111) < 1e-4


def test_principal_components_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    from fiscalflow.operators.stats import principal_components

    pc = principal_components(df, ["a", "b", "c", "d"])
    ref = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    assert np.allclose(pc["eigenvalues"], ref, rtol=1e-9)


def test_spearman_pairwise_complete_example(spark):
    from fiscalflow.operators.stats import spearman_pairs

    rows = [(1, 1.0, 1.0, 5.0), (2, 2.0, None, 5.0), (3, 3.0, None, 4.0), (4, 4.0, 3.0, None), (5, 5.0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "ID long, a double, b double, c double")
    got = {(a, b): (n, r) for a, b, n, r in spearman_pairs(df, ["a", "b", "c"])}
    assert got[("a", "b")][0] == 3 and abs(got[("a", "b")][1] - 0.5) < 1e-12
    # c over rows 1, 2, 3, 5 with a tie at 5: ranks 3.5, 3.5, 2, 1 against 1, 2, 3, 4.
    ra, rc = np.array([1, 2, 3, 4.0]), np.array([3.5, 3.5, 2, 1])
    assert got[("a", "c")][0] == 4 and abs(got[("a", "c")][1] - np.corrcoef(ra, rc)[0, 1]) < 1e-12
    # b and c share rows 1 and 5 only.
    assert got[("b", "c")][0] == 2 and abs(got[("b", "c")][1] + 1.0) < 1e-12


def test_spearman_matches_pandas_over_many_null_patterns(spark):
    from fiscalflow.operators.stats import spearman_pairs

    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(400, 7)) * 2)
    x[:, 3] += x[:, 0]
    x[:, 1] = np.where(rng.random(400) < 0.6, 0.0, x[:, 1])
    for c, share in ((1, 0.2), (2, 0.5), (4, 0.9), (5, 0.3)):
        x[rng.random(400) < share, c] = np.nan
    x[np.isnan(x[:, 5]), 6] = np.nan
    frame = pd.DataFrame(x, columns=list("gfedcba"))
    df = spark.createDataFrame([(i, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(x)], "ID long, " + ", ".join(f"{c} double" for c in frame))
    want = frame.corr("spearman")
    got = spearman_pairs(df.withColumn("constant", F.lit(1.0)), [*frame.columns, "constant"])
    assert len(got) == 28
    for a, b, n, rho in got:
        if "constant" in (a, b):
            assert rho is None
        else:
            assert n == frame[[a, b]].dropna().shape[0]
            assert abs(rho - want.loc[a, b]) < 1e-9


def test_fused_kmeans_laws_and_agreement_with_mllib(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(loc=c, scale=0.5, size=(50, 3)) for c in ((0, 0, 0), (3, 0, 1), (0, 3, -1), (2, 2, 2))])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "ID long, a double, b double, c double")
    fit = ml.relabel_by_size(ml.kmeans_fused(df, "ID", ["a", "b", "c"], 4, starts=5, max_iter=200, seed=42))
    cents = np.array(fit.centroids)
    assignment = np.argmin(((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1), axis=1)
    for j in range(4):
        assert np.allclose(pts[assignment == j].mean(axis=0), cents[j], atol=1e-9)
    inertia = ((pts - cents[assignment]) ** 2).sum()
    assert abs(inertia - fit.inertia) < 1e-6 * inertia
    ref = ml.kmeans_best(ml.assemble(df, ["a", "b", "c"]), 4, starts=5, max_iter=200, seed=42)
    assert fit.inertia <= ref.inertia * 1.01
    assert sorted(np.bincount(assignment, minlength=4).tolist(), reverse=True) == fit.sizes


def test_indices_from_fit_match_the_pass_based_indices(spark):
    rng = np.random.default_rng(21)
    pts = np.vstack([rng.normal(loc=c, scale=0.4, size=(30, 2)) for c in ((0, 0), (3, 1), (1, 4))])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)], "ID long, a double, b double")
    fit = ml.kmeans_fused(df, "ID", ["a", "b"], 3, starts=3, max_iter=100, seed=7)
    db, ch = ml.indices_from_fit(fit)
    lab = df.join(ml.assign_nearest(df, ["a", "b"], fit.centroids).select("ID", "cluster"), "ID")
    assert abs(db - ml.davies_bouldin(lab, ["a", "b"])) < 1e-9
    assert abs(ch - ml.calinski_harabasz(lab, ["a", "b"])) < 1e-6 * ch


def test_assign_nearest_replaces_an_existing_label_column(spark):
    df = line(spark, [0, 1, 10, 11], [0, 0, 1, 1])
    got = {r["ID"]: (r["cluster"], r["dist_centroide"]) for r in ml.assign_nearest(df, ["x"], [[10.5], [0.5]]).collect()}
    assert got == {1: (1, 0.5), 2: (1, 0.5), 3: (0, 0.5), 4: (0, 0.5)}


def test_ranked_cells_are_not_collected_to_be_broadcast(spark):
    from fiscalflow.operators.stats import ranked_cells

    cells = spark.createDataFrame([(1, 0, 2.0), (2, 0, 5.0)], "_k long, _ci int, _x double")
    ranks = spark.createDataFrame([(0, 2.0, [1.0]), (0, 5.0, [2.0])], "_ci int, _x double, _r array<double>")
    joined = ranked_cells(cells, ranks)
    assert {(r["_k"], r["_r"][0]) for r in joined.collect()} == {(1, 1.0), (2, 2.0)}
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
