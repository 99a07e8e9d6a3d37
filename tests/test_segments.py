"""Cluster summaries, integration and invoice edges on small hand-worked cases."""

from __future__ import annotations

import numpy as np
import pytest

from fiscalflow.plans import integrated, invoicing, segments, vat


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.fixture(scope="module")
def scores(spark):
    """Twenty members of cluster 0 with scores 1..20, and one of cluster 1."""
    made = [(i, 0, float(i), 5.0 * i, "alta" if i > 15 else "baja") for i in range(1, 21)] + [(21, 1, 7.0, 100.0, "alta")]
    return spark.createDataFrame(made, "ID bigint, cluster int, score_atipicidad double, percentil_intracluster double, nivel_prioridad string")


def test_priority_summary_counts_within_the_cluster(scores):
    got = rows_by(segments.priority_summary_of(scores), "cluster", "nivel_prioridad")
    assert set(got) == {(0, "alta"), (0, "baja"), (1, "alta")}
    high = got[0, "alta"]
    assert (high["n"], high["pct"], high["score_medio"], high["score_mediana"]) == (5, 25.0, 18.0, 18.0)
    assert got[1, "alta"]["pct"] == 100.0


def test_box_stats_leave_outliers_outside_the_whiskers(spark):
    df = spark.createDataFrame([(0, float(x)) for x in (1, 2, 3, 4, 5, 6, 7, 8, 100)], "cluster int, x double")
    r = segments.box_stats_of(df, "cluster", "x").first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 8.0, 1)


def test_typical_and_atypical_medians_gap_and_rank(spark, scores):
    # Members up to percentile 50 are 1..10, those from 95 on are 19 and 20.
    table = spark.createDataFrame([(i, float(i), 0.0 if i <= 10 else 3.0, 1.0) for i in range(1, 22)], "ID bigint, a double, b double, c double")
    got = rows_by(segments.typical_vs_atypical_of(scores, table, ["a", "b", "c"]), "cluster", "feature")
    a, b, c = (got[0, f] for f in "abc")
    assert (a["n_tipico"], a["n_atipico"], a["med_tipico"], a["med_atipico"]) == (10, 2, 5.5, 19.5)
    assert a["brecha"] == pytest.approx(14 / 5.5)
    # A typical median of 0 leaves the plain distance.
    assert b["brecha"] == 3.0
    assert [x["rank_brecha"] for x in (b, a, c)] == [1, 2, 3]
    alone = got[1, "a"]
    assert (alone["n_tipico"], alone["n_atipico"], alone["brecha"], alone["rank_brecha"]) == (0, 1, None, None)


def test_sweep_finds_the_groups_and_keeps_its_laws(spark):
    """Four groups of made-up members: inertia falls with every further cluster, and K = 4 fits best."""
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(at, 0.3, (40, 2)) for at in ((0, 0), (8, 0), (0, 8), (8, 8))])
    matrix = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "ID bigint, a double, b double")
    got = {r["k"]: r for r in segments.sweep_of(matrix, [2, 3, 4, 5, 6], starts=4, max_iter=50).collect()}
    inertia = [got[k]["inertia"] for k in range(2, 7)]
    assert all(b <= a * 1.01 for a, b in zip(inertia, inertia[1:]))
    assert max(got, key=lambda k: got[k]["silhouette"]) == max(got, key=lambda k: got[k]["calinski_harabasz"]) == min(got, key=lambda k: got[k]["davies_bouldin"]) == 4
    alone = segments.fit_segments(matrix, ["a", "b"], 4, 4, 50)
    assert alone.inertia == pytest.approx(got[4]["inertia"]) and alone.sizes == [40] * 4


def test_cluster_profile_has_every_flag_and_relative_medians(spark):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "ID bigint, cluster int")
    table = spark.createDataFrame([(1, 1.0, 1), (2, 3.0, 0), (3, None, 1), (4, 6.0, 0)], "ID bigint, x double, obligado int")
    # A count stays a count, also where it happens to hold only 0 and 1, and a flag without values stays a flag.
    counted = table.selectExpr("*", "obligado AS n_clientes_cf_fe", "CAST(NULL AS int) AS flag_rimpe")
    assert segments.profile_measures(counted) == ["flag_rimpe", "obligado"]
    profile = segments.cluster_profile_of(labels, table, ["x", "obligado"])
    got = rows_by(profile, "cluster", "measure")
    x = got[0, "x"]
    assert (x["n"], x["share"], x["mediana"], x["media"], x["n_validos"]) == (3, 0.75, 2.0, 2.0, 2)
    assert got[0, "obligado"]["media"] == pytest.approx(2 / 3)
    relative = rows_by(segments.relative_profile_of(profile), "cluster", "measure")
    assert relative[0, "x"]["relativo"] == 0.0 and relative[1, "x"]["relativo"] == pytest.approx(1.0)


def test_payment_ratio_shares_count_members_without_a_ratio(spark):
    labels = spark.createDataFrame([(i, 0) for i in range(4)], "ID bigint, cluster int")
    table = spark.createDataFrame([(0, 0.0), (1, 1.0), (2, 2.0), (3, None)], "ID bigint, ratio_pago_causado double")
    r = segments.payment_ratio_of(labels, table).first()
    assert (r["mediana"], r["media"], r["pct_ge_1"], r["pct_cero"]) == (1.0, 1.0, 50.0, 25.0)


def test_integration_keeps_all_members_and_the_first_of_equal_columns(spark):
    cohort = spark.createDataFrame([("A", 1), ("B", 2)], "ID0 string, ID bigint")
    first = spark.createDataFrame([(1, 10)], "ID bigint, n int")
    second = spark.createDataFrame([(1, 99, 5), (2, 98, 6)], "ID bigint, n int, m int")
    out = integrated.integrate(cohort, [("has_first", first), ("has_second", second)])
    columns = ["ID0", "ID", "n", "has_first", "m", "has_second"]
    assert sorted(out.columns) == sorted(columns)
    assert sorted(map(tuple, out.select(columns).collect())) == [("A", 1, 10, 1, 5, 1), ("B", 2, None, 0, 6, 1)]


def test_finished_vat_profile_sets_inactive_members_aside(spark):
    made = [(1, 1.0, 90, 1.5, -0.2), (2, None, 3, 0.1, 0.1)]
    profile = spark.createDataFrame(made, "ID bigint, med_factor_prop double, n_meses_cubiertos bigint, ratio_nc_ventas double, ratio_crt_imp_cmp double")
    active, inactive = vat.finalize_profile(profile)
    assert [tuple(r) for r in active.collect()] == [(1, 1.0, 72, 1.0, 0.0)]
    assert [r["ID"] for r in inactive.collect()] == [2]


def test_invoice_edges_tell_final_consumers_registered_and_missing_buyers_apart(spark):
    buyers = [invoicing.FINAL_CONSUMER, "B", "X", None]
    made = [("S", b, "2024", "1", *[1.0] * 7, 2) for b in buyers for _ in range(2)] + [("unknown", "B", "2024", "1", *[1.0] * 7, 2), ("S", "B", "2023", "1", *[1.0] * 7, 2)]
    amounts = ", ".join(f"{a} double" for a in invoicing.AMOUNTS)
    invoices = spark.createDataFrame(made, f"ruc_vendedor string, ruc string, anio_emision string, cod_ope_tipo_documento_adm string, {amounts}, numero_comprobantes int")
    registry = spark.createDataFrame([("S",), ("B",), ("B",)], "numero_ruc string")
    out = invoicing.invoice_edges_of(invoices, registry).collect()
    assert {(r["ruc_vendedor"], r["ruc"]): r["tipo_cliente"] for r in out} == {("S", buyers[0]): "CF", ("S", "B"): "REG", ("S", "X"): "NOREG", ("S", None): "NOREG"}
    assert all((r["sub_total_12"], r["numero_comprobantes"]) == (2.0, 4) for r in out)
