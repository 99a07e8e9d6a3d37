"""Small hand-worked cases of the listing and summary jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from fiscalflow.plans import circular, compliance, income, integrated, payments, segments, vat
from fiscalflow.plans.cohort import CohortRules


def test_rate_bands_close_on_the_right(spark):
    rows = [(0.0, 0.25), (0.10, 0.26), (0.11, 0.75), (0.51, None)]
    got = {(r["indicador"], r["tramo"]): (r["n"], r["pct"]) for r in compliance.rate_bands(spark.createDataFrame(rows, "tasa_omision double, tasa_tardio double")).collect()}
    assert got == {
        ("omision", 0): (1, 25.0), ("omision", 1): (1, 25.0), ("omision", 2): (1, 25.0), ("omision", 4): (1, 25.0),
        ("tardanza", 1): (1, 25.0), ("tardanza", 2): (1, 25.0), ("tardanza", 3): (1, 25.0), ("tardanza", None): (1, 25.0),
    }


def test_members_missing_from_each_source(spark):
    cohort = spark.range(1, 5).toDF("ID")
    known = {"a": spark.createDataFrame([(1,), (1,), (2,), (99,)], "ID long"), "b": spark.range(1, 5).toDF("ID"), "c": spark.range(0).toDF("ID")}
    got = {r["fuente"]: (r["n"], r["pct"]) for r in integrated.missing_from(cohort, known).collect()}
    assert got == {"a": (2, 50.0), "b": (0, 0.0), "c": (4, 100.0)}
    empty = integrated.missing_from(cohort.filter("false"), known).collect()
    assert [(r["n"], r["pct"]) for r in empty] == [(0, None)] * 3


def test_inactive_members_never_moved(spark):
    rows = [(1, "S", "O", 202401, 0), (1, "N", "S", 202403, 0), (1, "S", "O", 202403, 0), (2, "S", "O", 202401, 0), (2, "N", "O", 202402, 1)]
    returns = spark.createDataFrame(rows, "ID long, declaracion_cero string, sustitutiva_original string, periodo_yyyymm int, dentro_ventana int")
    assert [tuple(r) for r in vat.inactive_members_of(returns).collect()] == [(1, 3, 2, 1, 202401, 202403)]


def test_income_audit_cases_show_the_return_as_filed(spark):
    def made_up(i, costos):
        values = dict.fromkeys(income.HARMONIZED, 0.0) | {"ingresos": 100.0, "costos": costos, "perdida": 3.0}
        return (i, 2023, "C", *values.values())

    schema = "ID long, anio_fiscal int, forma string, " + ", ".join(f"{c} double" for c in income.HARMONIZED)
    returns = spark.createDataFrame([made_up(0, 2e9), *[made_up(i, float(i)) for i in range(1, 301)]], schema)
    cases = income.audit_cases_of(returns, spark.createDataFrame([], "ID long, obligado int")).collect()
    costs = [r for r in cases if r["motivo"] == "costos"]
    assert [(r["ID"], r["valor"], r["costos"], r["perdida"]) for r in costs] == [(0, 2e9, 2e9, 3.0)]
    # Of 300 ratios the third and fourth are averaged for p1, and the 297th and 298th for p99.
    assert sorted(r["ID"] for r in cases if r["motivo"] == "costos_ingresos") == [1, 2, 3, 298, 299, 300]


def test_model_has_a_row_per_cluster_and_feature(spark):
    model = spark.createDataFrame([(0, 5, [1.0, 2.0], 9.0, 3, 42)], "cluster int, n bigint, centroide array<double>, inercia double, iteraciones int, semilla int")
    rows = segments.model_rows(model, ["a", "b"])
    assert [tuple(r) for r in rows.collect()] == [(0, "a", 1.0, 5, 9.0, 3, 42), (0, "b", 2.0, 5, 9.0, 3, 42)]
    assert dict(rows.dtypes)["semilla"] == "bigint"


def test_june_paid_as_month_and_half_year_counts_once(spark):
    amounts = "total double, efectivo double, compensa double, nc double, importacion double, local double, efectivo_local double, compensa_local double, nc_local double"
    schema = f"ID long, impuesto_pk string, anio_fiscal int, mes_desde string, mes_hasta string, anio_recauda int, mes_recauda int, {amounts}"
    paid = (10.0, 10.0, 0.0, 0.0, 0.0, 10.0, 10.0, 0.0, 0.0)
    staged = spark.createDataFrame([(1, "23", 2024, "06", "06", 2024, 9, *paid), (1, "26", 2024, "01", "06", 2024, 9, *paid)], schema)
    got = payments.payment_profile_of(staged, spark.range(1, 2).toDF("ID")).first()
    assert (got["n_periodos_pagados_f05"], got["n_pagos_tardios_f05"], got["monto_pagos_tardios_f05"]) == (1, 1, 20.0)


def test_other_rules_get_their_own_stage():
    assert CohortRules().stage("cohort") == "cohort"
    assert len({CohortRules(min_filings=n).stage("cohort") for n in (12, 24, 60)}) == 3


def test_atypicality_ranks_have_no_gaps(spark):
    rows = spark.range(500).select(F.col("id").alias("ID"), (F.col("id") % 3).cast("int").alias("cluster"), F.sqrt(F.col("id").cast("double")).alias("dist_centroide"))
    silhouettes = rows.select("ID", F.sin(F.col("ID").cast("double")).alias("silhouette"))
    assert segments.score_atypicality(rows, silhouettes).filter("percentil_intracluster is null").count() == 0


def test_rings_are_listed_once_and_match_brute_force(spark):
    rng = np.random.default_rng(4)
    # Taxpayer "00" trades with everyone in both directions.
    pairs = {(f"{a:02}", f"{b:02}") for a, b in rng.integers(0, 25, (90, 2)) if a != b} | {(p, q) for i in range(1, 25) for p, q in (("00", f"{i:02}"), (f"{i:02}", "00"))}
    amount = {p: float(rng.integers(1, 1000)) for p in sorted(pairs)}
    want = {(a, b, None, amount[a, b], amount[b, a], None) for a, b in pairs if a < b and (b, a) in pairs}
    want |= {
        (a, b, c, amount[a, b], amount[b, c], amount[c, a])
        for a, b in pairs for c in {q for p, q in pairs if p == b} if a < b and a < c and (c, a) in pairs
    }
    got = circular.rings_of(spark.createDataFrame([(*p, m) for p, m in amount.items()], "a string, b string, amount double")).collect()
    assert len(got) == len(want) and {tuple(r)[:6] for r in got} == want
    for r in got:
        held = [m for m in tuple(r)[3:6] if m is not None]
        assert (r["monto_circular"], r["equilibrio"]) == (min(held), min(held) / max(held))
