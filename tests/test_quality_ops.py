"""Generic data-quality and projection operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fiscalflow.operators import quality as Q
from fiscalflow.operators import relational as R


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in (0, 1, 2, 3, 4, 10, None)], "x double")
    rows = Q.histogram(df, "x", bins=5).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 2, 1, 0, 1]
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 10.0
    trimmed = Q.histogram(df, "x", bins=2, trim_at=0.5).orderBy("bin").collect()
    assert sum(r["n"] for r in trimmed) == 3


def test_describe_shape_example(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 10)], "g string, x double")
    r = Q.describe_shape(df, ["g"], "x").first()
    assert abs(r["g1"] - 1.018234) < 1e-6 and abs(r["G1"] - 1.763633) < 1e-6 and abs(r["kurtosis"] - 2.2304) < 1e-4


def test_shape_can_be_written_though_two_names_differ_only_by_case(spark, tmp_path):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 10)], "g string, x double")
    shape = Q.describe_shape(df, ["g"], "x")
    shape.write.parquet(str(tmp_path / "shape"))
    back = shape.sparkSession.read.parquet(str(tmp_path / "shape"))
    assert back.columns == ["g", "n", "mean", "sd", "g1", "G1", "kurtosis"]
    assert back.collect() == shape.collect()
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_duplicate_conflicts_counts_null_status(spark):
    df = spark.createDataFrame([("k", "A"), ("k", None), ("j", "A"), ("j", "A"), ("i", "B")], "key string, s string")
    got = {r["key"]: (r["n_filas"], r["n_estados"], r["conflicto"]) for r in Q.duplicate_conflicts(df, ["key"], "s").collect()}
    assert got == {"k": (2, 2, 1), "j": (2, 1, 0)}


def test_reconcile_flags_differences(spark):
    detail = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "a double, b double")
    rollup = spark.createDataFrame([(4.0, 2.5)], "a double, b double")
    got = {r["medida"]: (r["diferencia"], r["ok"]) for r in Q.reconcile(detail, rollup, {"a": ("a", "a"), "b": ("b", "b")}).collect()}
    assert got == {"a": (0.0, 1), "b": (0.5, 0)}


def test_order_check_classes(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2020, 1, 1), d(2020, 1, 11)), (d(2020, 1, 1), d(2019, 12, 31)), (None, d(2020, 1, 1))], "a date, b date")
    got = {r["clase"]: (r["n"], r["gap_mediana"]) for r in Q.order_check(df, "a", "b").collect()}
    assert got == {"consistente": (1, 10.0), "inconsistente": (1, -1.0), "desconocido": (1, None)}


def test_quarantine_sets_aside_null_tests(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    kept, aside = Q.quarantine(df, F.col("x") > 0)
    assert [r["x"] for r in kept.collect()] == [1] and aside.count() == 2


def test_check_contract(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan"))], "k int, v double")
    with pytest.raises(ValueError):
        Q.check_contract(df, key=["k"], finite=["v"])
    assert Q.check_contract(df, key=["k"], n_rows=2, required=["k"])["rows"] == 2
    with pytest.raises(ValueError):
        Q.check_contract(df.unionByName(df), key=["k"])


def test_funnel_and_redundant_pairs(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    rows = Q.funnel([("all", df), ("v>1", df.filter("v > 1"))], "k").orderBy("etapa").collect()
    assert [(r["n_filas"], r["n_contribuyentes"]) for r in rows] == [(3, 2), (2, 2)]
    corr = spark.createDataFrame([("a", "b", 5, 0.9), ("a", "c", 5, -0.85), ("b", "c", 5, 0.1)], "feature_a string, feature_b string, n long, rho double")
    out = Q.redundant_pairs(corr, "rho", 0.8, ["c"]).collect()
    assert [(r["feature_a"], r["feature_b"], r["descarta_b"]) for r in out] == [("a", "b", 0), ("a", "c", 1)]


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, "11", None, 2.0)], "id int, code string, x double, tot_a double")
    c = R.conform(df, keep=["id"], keep_prefixes=["tot_"], rename={"tot_a": "total"}, labels={"id": "taxpayer"})
    assert c.columns == ["id", "total"] and c.schema["id"].metadata == {"label": "taxpayer"}
    codes = spark.createDataFrame([("221",), ("111",), (None,), ("23",)], "c string")
    assert sorted(r["c"] for r in R.filter_codes(codes, "c", prefixes=["22", "23"], negate=True).collect() if r["c"]) == ["111"]
    assert R.filter_codes(codes, "c", values=["111"]).count() == 1
    filled = R.fill_missing(df, ["x", "absent"], 0.0).first()
    assert filled["x"] == 0.0
    assert R.distinct_rows(spark.createDataFrame([(1,), (1,)], "a int")).count() == 1


def test_grouped_helpers(spark):
    df = spark.createDataFrame(
        [("a", 2020, "X", 1.0), ("a", 2021, "Y", 3.0), ("a", 2021, "X", 5.0), ("b", 2020, "X", None)],
        "k string, y int, cat string, v double",
    )
    s = {r["k"]: r for r in R.summarize_by(df, ["k"], {"t": ("sum0", "v"), "m": ("median", "v"), "n": ("count", "v")}).collect()}
    assert s["a"]["t"] == 9.0 and s["b"]["t"] == 0.0 and s["a"]["m"] == 3.0 and s["b"]["n"] == 0
    c = {r["k"]: r for r in R.sum_by_category(df, ["k"], "cat", "v", ["X", "Y"]).collect()}
    assert c["a"]["v_X"] == 6.0 and abs(c["a"]["share_v_Y"] - 1 / 3) < 1e-12 and c["b"]["share_v_X"] is None
    f = {r["k"]: r for r in R.first_last(df, "k", "y", ["v"]).collect()}
    assert f["a"]["v_primero"] == 1.0 and f["a"]["v_ultimo"] == 4.0 and f["a"]["v_tendencia"] == 3.0


def test_repair_with_median_and_resolve_parties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 1e9), ("b", 1e9)], "k string, v double")
    out = {(r["k"], r["v_orig"]): r for r in R.repair_with_median(df, "v", ["k"], F.col("v") > 1e6).collect()}
    assert out[("a", 1e9)]["v"] == 2.0 and out[("b", 1e9)]["v"] == 1e9 and out[("b", 1e9)]["v_sin_donante"] == 1
    edges = spark.createDataFrame([("S1", "T1"), ("S2", "T1"), ("S1", "T9")], "s string, t string")
    reg = spark.createDataFrame([("S1",), ("T1",)], "n string")
    coh = spark.createDataFrame([("T1",)], "ID0 string")
    got = {(r["s"], r["t"]): (r["t_registrado"], r["s_cohorte"], r["t_cohorte"]) for r in R.resolve_parties(edges, "s", "t", reg, "n", coh).collect()}
    assert got == {("S1", "T1"): (1, 0, 1), ("S1", "T9"): (0, 0, 0)}
