"""Hand-worked cases for the tax rules, on small made-up tables with odd rows."""

from __future__ import annotations

import datetime as dt

from fiscalflow.plans.cohort import reduce_obligations
from fiscalflow.plans.compliance import compliance_measures
from fiscalflow.plans.segments import score_atypicality
from fiscalflow.plans.vat import stage_returns
from fiscalflow.plans.withholding import withholding_edges_of
from fiscalflow.sources.ingest import ingest_obligations, ingest_withholdings

OBL = (
    "numero_ruc string, anio_fiscal string, mes_desde string, mes_hasta string, codigo_obligacion_tributaria string, "
    "cumplimiento string, tardio string, tiempo_demora string, fecha_cumplimiento string, fechavencimiento string"
)


def test_real_obligations_priority_and_excused_duplicates(spark):
    # Made-up obligation rows: a repeated period with two statuses, an excused duplicate, an exact repeat.
    rows = [
        ("A", "2024", "01", "01", "2", "Si Omiso", None, None, None, "2024-02-15"),
        ("A", "2024", "01", "01", "2", "No Omiso", "NO", "0", "2024-02-10", "2024-02-15"),
        ("A", "2024", "02", "02", "2", "Justificado", None, None, None, "2024-03-15"),
        ("A", "2024", "02", "02", "2", "No Omiso", "NO", "0", "2024-03-10", "2024-03-15"),
        ("B", "2023", "01", "06", "3", "Si Omiso", None, None, None, "2023-07-15"),
        ("B", "2023", "01", "06", "3", "Si Omiso", None, None, None, "2023-07-15"),
    ]
    typed, bad = ingest_obligations(spark.createDataFrame(rows, OBL))
    got = {(r["numero_ruc"], r["mes_desde"]): r["cumplimiento"] for r in reduce_obligations(typed).collect()}
    assert got == {("A", "01"): "No Omiso", ("B", "01"): "Si Omiso"}
    assert bad.count() == 0


def test_compliance_example(spark):
    # On time, 10 days late, late with no delay recorded, unfiled.
    rows = [
        (1, "A", 2024, "01", "01", "2", "No Omiso", 0, 0.0),
        (1, "A", 2024, "02", "02", "2", "No Omiso", 1, 10.0),
        (1, "A", 2024, "03", "03", "2", "No Omiso", 1, None),
        (1, "A", 2022, "04", "04", "2", "Si Omiso", 0, None),
    ]
    schema = (
        "ID long, numero_ruc string, anio_fiscal int, mes_desde string, mes_hasta string, codigo_obligacion_tributaria string, "
        "cumplimiento string, tardio_flag int, tiempo_demora double"
    )
    r = compliance_measures(spark.createDataFrame(rows, schema)).first()
    assert r["tasa_omision"] == 0.25 and abs(r["tasa_tardio"] - 2 / 3) < 1e-12
    assert r["promedio_dias_demora"] == 10.0 and r["n_severas"] == 1 and r["p90_dias_demora"] == 10.0
    assert r["tasa_omision_reciente"] == 0.0 and r["prop_mensual"] == 1.0 and r["semestral"] == 0


def test_withholding_edges_rates_and_party_cleaning(spark):
    schema = (
        "informante string, informado string, anio_emision string, mes_emision string, codigo_retencion string, "
        "descripcion_concepto string, clasificacion string, marca_medio_emision string, base_imponible string, valor_retenido string"
    )
    # Made-up withholding lines: a hand-typed party number with dashes, a repeated line,
    # an income-tax line, and a VAT class without its trailing space (not a VAT row).
    rows = [
        ("1790000001001", "0990-000001-001", "2024", "3", "9", "x", "IVA RETENCION ", "E", "100.0", "1.2"),
        ("1790000001001", "0990000001001", "2024", "3", "9", "x", "IVA RETENCION ", "E", "100.0", "1.2"),
        ("1790000001001", "0990000001001", "2024", "3", "2", "x", "IVA RETENCION ", "E", "50.0", "4.2"),
        ("1790000001001", "0990000001001", "2024", "3", "312", "x", "ACTIVIDAD ECONOMICA", "E", "200.0", "2.0"),
        ("1790000001001", "0990000001001", "2024", "3", "9", "x", "IVA RETENCION", "E", "9.0", "9.0"),
    ]
    lines = ingest_withholdings(spark.createDataFrame(rows, schema))
    registry = spark.createDataFrame([("1790000001001",), ("0990000001001",)], "numero_ruc string")
    cohort = spark.createDataFrame([("0990000001001", 2)], "ID0 string, ID long")
    edges = withholding_edges_of(lines, registry, cohort).collect()
    by_code = {(r["codigo_retencion"], r["clasificacion"]): r for r in edges}
    assert len(edges) == 3
    vat9 = by_code[("9", "IVA RETENCION ")]
    assert vat9["tarifa_iva"] == 10 and vat9["base_imponible"] == 200.0 and vat9["informado"] == "0990000001001"
    assert vat9["informado_registrado"] == 1 and vat9["informado_cohorte"] == 1 and vat9["informante_cohorte"] == 0
    assert by_code[("2", "IVA RETENCION ")]["tarifa_iva"] == 70
    assert by_code[("312", "ACTIVIDAD ECONOMICA")]["tarifa_iva"] is None


def test_atypicality_score_percentile_and_tiers(spark):
    labels = spark.createDataFrame(
        [(1, 0, 0.0), (2, 0, 1.0), (3, 0, 1.0), (4, 0, 2.0), (5, 1, 4.0)], "ID long, cluster int, dist_centroide double"
    )
    sil = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5), (4, 0.5), (5, -0.5)], "ID long, silhouette double")
    got = {r["ID"]: r for r in score_atypicality(labels, sil).collect()}
    eps = 1e-9
    assert abs(got[4]["score_atipicidad"] - (0.6 * 2.0 / (4.0 + eps) + 0.4 * (1 - 1.0 / (1.0 + eps)))) < 1e-12
    assert abs(got[5]["score_atipicidad"] - (0.6 * 4.0 / (4.0 + eps) + 0.4)) < 1e-12
    assert [got[i]["percentil_intracluster"] for i in (1, 2, 3, 4)] == [25.0, 62.5, 62.5, 100.0]
    assert got[4]["nivel_prioridad"] == 5 and got[1]["nivel_prioridad"] == 1 and got[5]["nivel_prioridad"] == 5


def test_parse_registry_dates_types(spark):
    from fiscalflow.sources.ingest import ingest_registry

    raw = spark.createDataFrame(
        [("0100000001001", "  Made-up name", "2020-01-02", "02/01/2020", None)],
        "numero_ruc string, razon_social string, fecha_inicio_actividades string, fecha_inscripcion string, fecha_suspension_def string",
    )
    r = ingest_registry(raw).first()
    assert "razon_social" not in r.asDict()
    assert r["fecha_inicio_actividades"] == dt.date(2020, 1, 2) == r["fecha_inscripcion"]


def test_income_ratio_rules(spark):
    from fiscalflow.plans.income import HARMONIZED, income_ratios_of

    def row(i, costos, utilidad, ingresos=100.0, activo=200.0, pasivo=50.0, patrimonio=150.0, impuesto=5.0, retenido=8.0):
        base = dict.fromkeys(HARMONIZED, 0.0)
        base.update(costos=costos, utilidad=utilidad, ingresos=ingresos, activo=activo, pasivo=pasivo, patrimonio=patrimonio,
                    impuesto=impuesto, retenido=retenido, utilidad_gravable=20.0, perdida=1.0, perdida_tributaria=2.0)
        return (i, 2023, "C", *[base[f] for f in HARMONIZED])

    schema = "ID long, anio_fiscal int, forma string, " + ", ".join(f"{f} double" for f in HARMONIZED)
    # Made-up returns: a negative cost, an absurd cost, and an ordinary one.
    returns = spark.createDataFrame([row(1, -5.0, 10.0), row(2, 2e9, 30.0), row(3, 60.0, 25.0)], schema)
    books = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "ID long, obligado int")
    got = {r["ID"]: r for r in income_ratios_of(returns, books).collect()}
    assert got[1]["costos"] == 0.0 and got[1]["outlier_costos"] == 0
    assert got[2]["costos"] is None and got[2]["perdida"] is None and got[2]["perdida_tributaria"] is None and got[2]["outlier_costos"] == 1
    assert got[3]["margen_operativo"] == 0.25 and got[3]["costos_ingresos"] == 0.6
    assert got[3]["carga_efectiva_ir"] == 0.25 and abs(got[3]["gap_ret_ir"] - 3.0 / 8.0) < 1e-12
    # Balance-sheet ratios only for taxpayers that keep books.
    assert got[3]["roa"] == 0.125 and got[3]["endeudamiento"] == 0.25 and got[2]["roa"] is None


def test_payment_profile_rules(spark):
    from fiscalflow.plans.payments import payment_profile_of

    schema = (
        "ID long, impuesto_pk string, anio_fiscal int, mes_desde string, mes_hasta string, anio_recauda int, mes_recauda int, "
        "total double, efectivo double, compensa double, nc double, importacion double, local double, "
        "efectivo_local double, compensa_local double, nc_local double"
    )
    # Made-up staged payments: period 2024-01 paid on time in cash and late by offset, period 2024-02 paid on time.
    rows = [
        (1, "23", 2024, "01", "01", 2024, 2, 100.0, 100.0, 0.0, 0.0, 0.0, 100.0, 100.0, 0.0, 0.0),
        (1, "23", 2024, "01", "01", 2024, 5, 50.0, 0.0, 50.0, 0.0, 0.0, 50.0, 0.0, 50.0, 0.0),
        (1, "23", 2024, "02", "02", 2024, 3, 50.0, 50.0, 0.0, 0.0, 0.0, 50.0, 50.0, 0.0, 0.0),
        (1, "32", 2024, "02", "02", 2024, 3, 20.0, 20.0, 0.0, 0.0, 20.0, 0.0, 0.0, 0.0, 0.0),
    ]
    staged = spark.createDataFrame(rows, schema)
    cohort = spark.createDataFrame([(1,), (2,)], "ID long")
    got = {r["ID"]: r for r in payment_profile_of(staged, cohort).collect()}
    a, b = got[1], got[2]
    assert a["reca_total_f05"] == 200.0 and a["reca_importaciones_f05"] == 20.0
    assert a["prop_efectivo_f05"] == 0.75 and a["prop_compensa_f05"] == 0.25
    assert a["n_periodos_pagados_f05"] == 2 and a["n_pagos_tardios_f05"] == 1 and a["monto_pagos_tardios_f05"] == 150.0
    # Amount-weighted lag over positive local payments: (1*100 + 4*50 + 1*50) / 200.
    assert a["rezago_medio_f05"] == 1.75 and a["rezago_max_f05"] == 4
    assert a["flag_sin_recaudacion_f05"] == 0 and a["flag_usa_compensa_f05"] == 1
    assert b["flag_sin_recaudacion_f05"] == 1 and b["reca_total_f05"] == 0.0 and b["prop_efectivo_f05"] is None


def test_vat_activity_window_example(spark):
    from fiscalflow.plans.vat import MOVEMENT, mark_window

    cols = ", ".join(f"{m} double" for m in MOVEMENT)
    sales = [0.0, 5.0, 0.0, 7.0, 0.0]
    rows = [(1, 202401 + i, s, *[0.0] * (len(MOVEMENT) - 1)) for i, s in enumerate(sales)]
    # A second taxpayer with a missing measure: missing counts as movement.
    rows.append((2, 202401, None, *[0.0] * (len(MOVEMENT) - 1)))
    rows.append((3, 202401, 0.0, *[0.0] * (len(MOVEMENT) - 1)))
    df = spark.createDataFrame(rows, f"ID long, periodo_yyyymm int, {cols}")
    got = {(r["ID"], r["periodo_yyyymm"]): r["dentro_ventana"] for r in mark_window(df).collect()}
    assert [got[(1, 202401 + i)] for i in range(5)] == [0, 1, 1, 1, 0]
    assert got[(2, 202401)] == 1 and got[(3, 202401)] == 0


def test_vat_profile_shares_months_and_ratios(spark):
    from fiscalflow.plans.vat import MEASURE_BOXES, vat_profile_of

    measures = list(MEASURE_BOXES)

    def ret(period, kind, zero, amended, causado, pagado, ventas):
        vals = dict.fromkeys(measures, 0.0)
        vals.update(agr_iva_causado=causado, agr_iva_pagado=pagado, agr_v_grav_nta=ventas, agr_v_grav_brt=ventas, agr_factor_prop=1.0)
        return (1, period // 100, period, kind, zero, amended, 1, *[vals[m] for m in measures])

    schema = (
        "ID long, anio_fiscal int, periodo_yyyymm int, tipo_decl int, declaracion_cero string, sustitutiva_original string, "
        "dentro_ventana int, " + ", ".join(f"{m} double" for m in measures)
    )
    # Made-up returns: two monthly (one a zero return, one amended) and one half-yearly.
    rows = [
        ret(202401, 1, "S", "O", 0.0, 0.0, 0.0),
        ret(202402, 1, "N", "S", 10.0, 5.0, 100.0),
        ret(202312, 2, "N", "O", 30.0, 30.0, 300.0),
    ]
    p = vat_profile_of(spark.createDataFrame(rows, schema)).first()
    assert p["n_declaraciones"] == 3 and abs(p["pct_decl_cero"] - 1 / 3) < 1e-12 and abs(p["pct_decl_sustitutiva"] - 1 / 3) < 1e-12
    assert p["n_meses_cubiertos"] == 2 + 6 and p["tipo_decl_predominante"] == 1
    assert p["tot_iva_causado"] == 40.0 and p["ratio_pago_causado"] == 35.0 / 40.0
    assert p["n_anos_con_vtas"] == 2


def test_registry_attribute_flags_and_dates(spark):
    from fiscalflow.plans.registry import registry_attributes_of

    d = dt.date
    schema = (
        "ID long, codigo_opera_area string, codigo_opera_clase_contrib string, obligado string, codigo_opera_tipo_artesano string, "
        "gran_contribuyente string, codigo_opera_estado_contrib string, codigo_opera_actividad_eco string, "
        "fecha_inicio_actividades date, fecha_inscripcion date, fecha_suspension_def date"
    )
    # Made-up registry rows: a small-regime person and a company with an implausible 1900 start date and a blank activity.
    rows = [
        (1, "111", "RMP", "N", "2", None, "ACT", "G471101", d(2016, 1, 1), d(2015, 6, 1), None),
        (2, "211", "OTR", "S", None, "SI", "SDE", " ", d(1900, 1, 1), d(2010, 1, 1), d(2020, 1, 1)),
    ]
    got = {r["ID"]: r for r in registry_attributes_of(spark.createDataFrame(rows, schema)).collect()}
    a, b = got[1], got[2]
    assert a["flag_rimpe"] == 1 and a["flag_artesano"] == 1 and a["flag_persona_natural"] == 1 and a["flag_sociedad"] == 0
    assert a["ciiu_seccion_ruc"] == "G" and a["ciiu_2dig_ruc"] == "47" and a["gap_inicio_inscr"] == -214.0
    assert abs(a["antig_actividad"] - (d(2025, 12, 31) - d(2016, 1, 1)).days / 365.25) < 1e-12
    assert b["fecha_inicio_actividades"] is None and b["antig_actividad"] is None
    assert b["flag_obligado_contab"] == 1 and b["flag_gran_contrib"] == 1 and b["flag_bajo_supercia"] == 1 and b["flag_suspendido_def"] == 1
    assert b["ciiu_seccion_ruc"] is None


def test_returns_are_kept_by_member_and_obligated_period(spark):
    """Repeated obligations keep a return once, and repeated returns stay."""
    period = "anio_fiscal int, mes_desde string, mes_hasta string"
    returns = [("A", 2023, "01", "01", "01", 0.5), ("A", 2023, "01", "01", "01", 0.5), ("A", 2023, "02", "02", "02", None), ("B", 2023, "01", "01", "01", 0.5),
               ("C", 2023, "01", "01", "01", 0.5), (None, 2023, "01", "01", "01", 0.5)]
    vat = spark.createDataFrame(returns, f"numero_identificacion string, {period}, mes_fiscal string, fap_crt_tdf_2110 double")
    obligations = spark.createDataFrame([(who, 2023, "01", "01") for who in ("A", "A", "B", "C", None)], f"numero_ruc string, {period}")
    cohort = spark.createDataFrame([("A", 1), ("B", 2)], "ID0 string, ID bigint")
    out = stage_returns(vat, cohort, obligations, spark.createDataFrame([("B",), (None,)], "numero_identificacion string"))
    assert [(r["ID"], r["periodo_yyyymm"], r["tipo_decl"]) for r in out.collect()] == [(1, 202301, 1)] * 2
