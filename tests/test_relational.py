"""Generic relational operators against brute-force answers on small hand-built tables."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fiscalflow.operators import relational as R


def type2(xs, p):
    xs = sorted(xs)
    n = len(xs)
    num = round(p * 10000) * n
    if num % 10000 == 0:
        k = num // 10000
        return (xs[k - 1] + xs[min(k, n - 1)]) / 2.0 if k >= 1 else xs[0]
    return xs[min(n, math.ceil(num / 10000)) - 1]


def type7(xs, p):
    xs = sorted(xs)
    h = (len(xs) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_quantiles_match_brute_force_with_ties_and_nulls(spark):
    rnd = random.Random(7)
    data = [(g, float(rnd.randint(0, 9)) if rnd.random() > 0.1 else None) for g in ("a", "b", "c") for _ in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(data, "g string, x double")
    ps = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    for method, ref in (("type2", type2), ("type7", type7)):
        got = {r["g"]: r for r in R.quantiles(df, ["g"], "x", ps, method=method).collect()}
        for g in ("a", "b", "c"):
            xs = [x for gg, x in data if gg == g and x is not None]
            if not xs:
                continue
            assert got[g]["n"] == len(xs)
            for name, p in ps.items():
                assert abs(got[g][name] - ref(xs, p)) < 1e-9, (method, g, name)


def test_type2_example(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    r = R.quantiles(df, [], "x", {"p25": 0.25, "p90": 0.9}, method="type2").first()
    assert (r["p25"], r["p90"]) == (3.0, 9.5)


def test_quantiles_of_counted_values_and_fine_probabilities(spark):
    counted = spark.createDataFrame([(1.0, 3), (2.0, 1), (5.0, 996), (None, 7)], "x double, times int")
    r = R.quantiles(counted, [], "x", {"low": 0.003, "next": 0.00301, "mid": 0.5}, method="type2", count="times").first()
    assert (r["n"], r["low"], r["next"], r["mid"]) == (1000, 1.5, 2.0, 5.0)
    with pytest.raises(ValueError):
        R.quantiles(counted, [], "x", {"third": 1 / 3}, method="type2")


def test_percentile_rank_average_ties(spark):
    df = spark.createDataFrame([(1, "k", 1.0), (2, "k", 2.0), (3, "k", 2.0), (4, "k", 3.0)], "id int, g string, x double")
    got = {r["id"]: r["p"] for r in R.percentile_rank(df, "g", "x", out="p").collect()}
    assert got == {1: 25.0, 2: 62.5, 3: 62.5, 4: 100.0}


def test_dense_id_follows_key_order(spark):
    keys = [f"{i:013d}" for i in random.Random(3).sample(range(10**6), 50)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted((r["k"], r["ID"]) for r in R.dense_id(df, "k", partitions=4).collect())
    assert [i for _, i in got] == list(range(1, 51))


def test_keep_by_priority_and_modal_value(spark):
    df = spark.createDataFrame([("a", 2, 1), ("a", 0, 2), ("b", 1, 3), ("b", 1, 4)], "k string, pr int, v int")
    got = {r["k"]: r["v"] for r in R.keep_by_priority(df, ["k"], F.col("pr"), ["v"]).collect()}
    assert got == {"a": 2, "b": 3}
    m = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", None), ("a", None), ("a", None)], "k string, s string")
    # A tie between x and y goes to the greater value; nulls never win.
    assert R.modal_value(m, "k", "s").first()["modal"] == "y"


def test_hhi_and_variation(spark):
    df = spark.createDataFrame([("a", "p", 1.0), ("a", "p", 1.0), ("a", "q", 2.0), ("b", "p", 0.0)], "k string, c string, x double")
    got = {r["k"]: (r["hhi"], r["n_counterparties"]) for r in R.hhi(df, "k", "c", "x", empty=None).collect()}
    assert got["a"] == (0.5, 2) and got["b"] == (None, 1)
    v = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 4.0), ("b", 1, 5.0)], "k string, t int, x double")
    got = {r["k"]: (r["cv"], r["n_positive"]) for r in R.variation(v, "k", "t", "x").collect()}
    assert abs(got["a"][0] - (math.sqrt(2.0) / 3.0)) < 1e-12 and got["b"] == (None, 1)


def test_winsorize_caps_within_groups_and_keeps_null(spark):
    data = [("y1", float(i)) for i in range(1, 101)] + [("y1", None), ("y2", 5.0), ("y2", 7.0)]
    df = spark.createDataFrame(data, "g string, x double")
    out = R.winsorize(df, ["x"], ["g"], 0.01, 0.99, method="type2")
    vals = {r["x"] for r in out.filter("g = 'y1'").collect()}
    # Type 2 with n = 100: p1 is the mean of the 1st and 2nd values, p99 of the 99th and 100th.
    assert min(v for v in vals if v is not None) == 1.5 and max(v for v in vals if v is not None) == 99.5
    assert None in vals
    assert sorted(r["x"] for r in out.filter("g = 'y2'").collect()) == [5.0, 7.0]


def test_sample_stratified_quotas_and_repeatability(spark):
    data = [(i, 0 if i < 70 else 1 if i < 95 else 2) for i in range(100)]
    df = spark.createDataFrame(data, "id long, s int")
    a = R.sample_stratified(df, "id", "s", 20, seed=42)
    counts = {r["s"]: r["count"] for r in a.groupBy("s").count().collect()}
    assert counts == {0: 14, 1: 5, 2: 1}
    b = R.sample_stratified(df, "id", "s", 20, seed=42)
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())


def test_crosstab_margins_and_frequency(spark):
    df = spark.createDataFrame([("1", "ACT"), ("1", "PAS"), ("2", "ACT"), ("2", "ACT")], "t string, e string")
    got = {(r["t"], r["e"]): (r["n"], r["pct_fila"]) for r in R.crosstab(df, "t", "e").collect()}
    assert got[("TOTAL", "TOTAL")] == (4, 100.0)
    assert got[("1", "PAS")] == (1, 50.0) and got[("TOTAL", "ACT")] == (3, 75.0)
    f = R.frequency(spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "c string"), "c").collect()
    assert [r["c"] for r in f] == ["b", None, "a"] and f[-1]["pct_acumulado"] == 100.0


def test_compare_keys(spark):
    a = spark.createDataFrame([("1",), ("2",), ("2",)], "k string")
    b = spark.createDataFrame([("2",), ("3",)], "k string")
    r = R.compare_keys(a, b, "k").first()
    assert (r["n_ambos"], r["solo_a"], r["solo_b"]) == (1, 1, 1)


def test_dense_id_of_many_rows_has_no_gaps(spark):
    """More rows than the range partitioner samples, in one partition, with a further column."""
    n = 20000
    df = spark.range(n).selectExpr("lpad(cast(pmod(id * 7919, 20000) as string), 8, '0') as k", "id as other").coalesce(1)
    out = R.dense_id(df, "k", partitions=4).orderBy("k").collect()
    assert [r["ID"] for r in out] == list(range(1, n + 1))


def test_quantiles_and_ranks_without_exchange_reuse(spark):
    df = spark.range(60000).selectExpr("cast(pmod(id * 7919, 60000) as double) as v").coalesce(1)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert R.quantiles(df, [], "v", {"m": 0.5}, "type7", partitions=4).first()["m"] == 29999.5
        assert R.average_rank(df, [], "v").filter("rank != v + 1").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
