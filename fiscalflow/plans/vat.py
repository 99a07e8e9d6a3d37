"""VAT returns: staging, per-return measures, repairs, annual panel and profile.

The staged returns are the largest table of the pipeline, so they are
shuffled by ``ID`` once and written once, with their measures, repaired voucher
counts and activity-window mark. Each stored file holds whole taxpayers in
``ID`` order, so every later reduction by ``ID`` combines almost all rows before
its shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.functions.expr import clamp, flag, missing_or_above, period_kind, row_sum, safe_ratio
from fiscalflow.operators.relational import active_window, exclude, restrict_to
from fiscalflow.operators.quality import reconcile
from fiscalflow.plans import typed
from fiscalflow.plans.cohort import COHORT_SQL, REAL_OBLIGATION_ROWS_SQL, _sql_date, cohort_stage, real_obligations_stage
from fiscalflow.plans.context import Workspace
from fiscalflow.sources.ingest import VAT_BOXES_ADDED_2024
from fiscalflow.sources.io import write_report

# Per-return measures: each is the strict sum (null if any term is null) of
# the listed boxes, named by their box suffix.
MEASURE_BOXES = {
    "agr_v_grav_brt": ("vlb_eaf_tdc_450", "vt_bru_afj_tdc_510", "vlb_eaf_tvar_451", "vlb_eaf_t5_452"),
    "agr_v_grav_nta": ("vln_eaf_tdc_460", "vt_nta_afj_tdc_520", "vln_eaf_tvar_461", "vln_eaf_t5_462"),
    "agr_imp_v_grav": ("imp_vln_eaf_tdc_470", "imp_vt_nta_afj_tdc_530", "imp_vln_eaf_tvar_471", "imp_vln_eaf_t5_472"),
    "agr_v_tc_cdc": ("vln_cdc_eaf_tce_680", "vt_nta_afj_cdc_tce_710", "exportaciones_netas_bienes_800", "exp_netas_servicios_820"),
    "agr_v_tc_sdc": ("vln_sdc_eaf_tce_580", "vt_nta_afj_sdc_tce_620"),
    "agr_v_no_obj": ("vt_nta_no_objeto_iva_1040",),
    "agr_imp_iva_vtas_per": ("tot_imp_vnl_mac_iaf_1260",),
    "agr_c_grav_cdc_nta": ("cln_bys_cdc_eaf_tdc_1280", "cln_afj_cdc_tdc_1400", "cln_bys_cdc_eaf_tdc_1281", "cln_b_cdc_eaf_t5_1262",
                           "ipr_nta_bie_eaf_tdc_1554", "ipr_nta_bie_tdc_1610", "ipr_nta_afj_tdc_1650"),
    "agr_imp_c_cdc": ("icl_nta_bys_cdc_eaf_tdc_1290", "icl_nta_afj_cdc_tdc_1410", "icl_nta_bys_cdc_eaf_tdc_1291",
                      "icl_nta_bi_cdc_eaf_t5_1263", "imp_ipr_nta_bie_eaf_tdc_1556", "imp_ipr_nta_bie_tdc_1620",
                      "imp_ipr_nta_afj_tdc_1660"),
    "agr_c_grav_sdc_nta": ("cln_bos_sdc_eaf_tdc_1550",),
    "agr_c_tc_iaf": ("cln_bys_iaf_tce_1730",),
    "agr_c_rimpe": ("cln_rise_1740",),
    "agr_factor_prop": ("fap_crt_tdf_2110",),
    "agr_crt_aplicable": ("crt_acu_fap_2130",),
    "agr_iva_causado": ("impuesto_causado_2140",),
    "agr_crt_mes": ("credito_tributario_mac_2150",),
    "agr_saldo_crt_acum": ("saldo_crt_clo_ipr_msi_2220", "saldo_crt_rfu_msi_2230"),
    "agr_ret_recibidas": ("rfu_mes_actual_2200",),
    "agr_iva_pagar_perc": ("tot_imp_apa_percepcion_2270",),
    "agr_ret_efectuadas": ("tot_iva_retenido_2550",),
    "agr_iva_total_pagar": ("tot_iva_a_pagar_2560",),
    "agr_iva_pagado": ("total_pagado_2640",),
    "agr_multas_int": ("multas_2630", "interes_por_mora_2620"),
    "agr_cve_emitidos": ("tot_cve_emitidos_252",),
    "agr_cve_anulados": ("tot_cve_anulados_254",),
    "agr_cve_recibidos": ("tot_cve_recibidos_aen_256",),
}

# Measures summed into the annual panel and the whole-history totals.
SUMMED = (
    "v_grav_nta", "v_grav_brt", "imp_v_grav", "imp_iva_vtas_per", "v_tc_cdc", "v_tc_sdc", "c_grav_cdc_nta",
    "imp_c_cdc", "c_grav_sdc_nta", "c_tc_iaf", "c_rimpe", "crt_aplicable", "iva_causado", "iva_pagado",
    "iva_total_pagar", "ret_recibidas", "ret_efectuadas", "multas_int", "cve_emitidos", "cve_anulados",
    "cve_recibidos",
)
PANEL_MEASURES = (
    "v_grav_nta", "v_grav_brt", "imp_v_grav", "v_tc_cdc", "v_tc_sdc", "c_grav_cdc_nta", "imp_c_cdc",
    "c_grav_sdc_nta", "c_tc_iaf", "iva_causado", "iva_pagado", "ret_recibidas",
)
# Measures whose positive value marks a return with activity.
MOVEMENT = ("agr_v_grav_nta", "agr_v_tc_cdc", "agr_v_tc_sdc", "agr_c_grav_cdc_nta", "agr_c_tc_iaf", "agr_c_grav_sdc_nta")
# Voucher counts of a return: issued, voided and received.
VOUCHERS = ("cve_emitidos", "cve_anulados", "cve_recibidos")


@dataclass(frozen=True)
class VoucherLimits:
    """Plausible maxima of voucher counts per return, monthly and half-yearly."""

    issued_monthly: float = 5_000_000
    issued_half_year: float = 30_000_000
    voided_monthly: float = 1_000_000
    voided_half_year: float = 6_000_000


# ---------------------------------------------------------------- operators


def stage_returns(vat: DataFrame, cohort: DataFrame, real_obl: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Cohort returns of obligated periods, exclusions dropped, factor capped, kind set, new boxes zero-filled."""
    period = ["numero_identificacion", "anio_fiscal", "mes_desde", "mes_hasta"]
    obl = real_obl.select(F.col("numero_ruc").alias("numero_identificacion"), *period[1:]).distinct()
    # The members' periods are narrow, so they are settled first and the wide returns take part in one join only.
    periods = exclude(restrict_to(obl, cohort, "numero_identificacion"), exclusions.select("numero_identificacion"), "numero_identificacion")
    df = vat.join(periods, period)
    fills = {b: F.coalesce(F.col(b), F.lit(0.0)) for b in VAT_BOXES_ADDED_2024 if b in df.columns}
    return df.withColumns(
        {
            # A missing factor counts as above 1, so it becomes 1 as well.
            "fap_crt_tdf_2110": F.when(missing_or_above("fap_crt_tdf_2110", 1), F.lit(1.0)).otherwise(F.col("fap_crt_tdf_2110")),
            "tipo_decl": period_kind("mes_desde", "mes_hasta"),
            "periodo_yyyymm": (F.col("anio_fiscal") * 100 + F.col("mes_fiscal").try_cast("int")).cast("int"),
            **fills,
        }
    )


def return_measures(staged: DataFrame) -> DataFrame:
    """Per-return measures, with the period, kind and behaviour marks the profile needs."""
    return staged.select(
        "ID", "numero_identificacion", "anio_fiscal", "mes_desde", "mes_hasta", "periodo_yyyymm", "tipo_decl",
        "fecha_recepcion", "sustitutiva_original", "declaracion_cero",
        *[row_sum(boxes).alias(name) for name, boxes in MEASURE_BOXES.items()],
    )


def repair_vouchers(measures: DataFrame, limits: VoucherLimits = VoucherLimits()) -> DataFrame:
    """Replace bad voucher counts by the taxpayer's median of good ones for that period kind.

    A count is bad when null or above its limit. ``sin_donante`` marks rows
    with a bad count and no good value to take a median from.
    """
    monthly = F.col("tipo_decl") == 1
    lim = {
        "cve_emitidos": F.when(monthly, limits.issued_monthly).otherwise(limits.issued_half_year),
        "cve_recibidos": F.when(monthly, limits.issued_monthly).otherwise(limits.issued_half_year),
        "cve_anulados": F.when(monthly, limits.voided_monthly).otherwise(limits.voided_half_year),
    }
    bad = {c: F.coalesce(F.col(f"agr_{c}").isNull() | (F.col(f"agr_{c}") > lim[c]), F.lit(True)) for c in lim}
    peers = Window.partitionBy("ID", "tipo_decl")
    df = measures.select(
        "*",
        *[b.alias(f"_bad_{c}") for c, b in bad.items()],
        *[F.median(F.when(~b, F.col(f"agr_{c}"))).over(peers).alias(f"_med_{c}") for c, b in bad.items()],
    )
    no_donor = [F.col(f"_bad_{c}") & F.col(f"_med_{c}").isNull() for c in lim]
    return df.select(
        *measures.columns,
        *[F.when(F.col(f"_bad_{c}") & F.col(f"_med_{c}").isNotNull(), F.col(f"_med_{c}")).otherwise(F.col(f"agr_{c}")).alias(c) for c in lim],
        flag(reduce(or_, no_donor)).alias("sin_donante"),
        F.greatest(*[F.col(f"_bad_{c}").cast("int") for c in lim]).alias("_any_bad"),
    )


def mark_window(measures: DataFrame) -> DataFrame:
    """Add ``dentro_ventana``: the return lies between the taxpayer's first and last period with movement.

    A missing measure counts as movement.
    """
    moving = reduce(or_, [missing_or_above(m, 0) for m in MOVEMENT])
    return active_window(measures, "ID", "periodo_yyyymm", moving, out="dentro_ventana")


def annual_panel(windowed: DataFrame, measures=PANEL_MEASURES) -> DataFrame:
    """Taxpayer x year sums of measures over returns inside the activity window."""
    inside = windowed.filter(F.col("dentro_ventana") == 1)
    return inside.groupBy("ID", "anio_fiscal").agg(
        F.count("*").cast("bigint").alias("n_decl"),
        *[F.coalesce(F.sum(f"agr_{m}"), F.lit(0.0)).alias(f"sa_{m}") for m in measures],
    )


def vat_profile_of(windowed: DataFrame) -> DataFrame:
    """One VAT profile per taxpayer: totals, counts, shares, medians, CVs, ratios and flags.

    Totals and behaviour shares run over all returns; medians, positive-year
    counts and CVs over the activity window only.
    """
    anul_alta = missing_or_above("agr_cve_emitidos", 0) & missing_or_above(F.try_divide(F.col("agr_cve_anulados"), F.col("agr_cve_emitidos")), 0.20)
    nc_alta = missing_or_above("agr_v_grav_brt", 0) & missing_or_above(
        F.try_divide(F.col("agr_v_grav_brt") - F.col("agr_v_grav_nta"), F.col("agr_v_grav_brt")), 0.10
    )
    marks = {
        "n_decl_cero": F.col("declaracion_cero") == "S",
        "n_decl_sustitutiva": F.col("sustitutiva_original") == "S",
        "n_decl_con_mora": missing_or_above("agr_multas_int", 0),
        "n_decl_anul_alta": anul_alta,
        "n_decl_nc_alta": nc_alta,
        "n_decl_saldo_pos": missing_or_above("agr_saldo_crt_acum", 0),
        "n_decl_mensuales": F.col("tipo_decl") == 1,
        "n_decl_semestrales": F.col("tipo_decl") == 2,
    }
    inside = F.col("dentro_ventana") == 1
    totals = windowed.groupBy("ID").agg(
        *[F.coalesce(F.sum(f"agr_{m}"), F.lit(0.0)).alias(f"tot_{m}") for m in SUMMED],
        F.sum("dentro_ventana").cast("bigint").alias("n_decl_dentro_vent"),
        *[F.count_if(c).cast("bigint").alias(n) for n, c in marks.items()],
        F.count("periodo_yyyymm").cast("bigint").alias("n_declaraciones"),
        F.min("periodo_yyyymm").alias("periodo_primer_decl"),
        F.max("periodo_yyyymm").alias("periodo_ultimo_decl"),
        F.median(F.when(inside, F.col("agr_factor_prop"))).alias("med_factor_prop"),
        F.median(F.when(inside, F.col("agr_saldo_crt_acum"))).alias("med_saldo_crt_acum"),
        F.median(F.when(inside, F.col("agr_v_grav_nta"))).alias("med_v_grav_nta"),
    )
    panel = annual_panel(windowed, ("v_grav_nta", "v_tc_cdc", "c_grav_cdc_nta", "ret_efectuadas", "iva_pagado", "ret_recibidas"))
    years = panel.groupBy("ID").agg(
        F.count_if(F.col("sa_v_grav_nta") > 0).cast("bigint").alias("n_anos_con_vtas"),
        F.count_if(F.col("sa_v_tc_cdc") > 0).cast("bigint").alias("n_anos_con_exp_tc_cdc"),
        F.count_if(F.col("sa_c_grav_cdc_nta") > 0).cast("bigint").alias("n_anos_con_compras"),
        F.count_if(F.col("sa_ret_efectuadas") > 0).cast("bigint").alias("n_anos_con_retenedor"),
        F.count_if(F.col("sa_iva_pagado") > 0).cast("bigint").alias("n_anos_con_iva_pagado"),
        *[
            F.when(F.avg(f"sa_{m}") > 0, F.try_divide(F.stddev_samp(f"sa_{m}"), F.avg(f"sa_{m}"))).alias(f"cv_{m}")
            for m in ("v_grav_nta", "c_grav_cdc_nta", "iva_pagado", "ret_recibidas")
        ],
    )
    p = totals.join(years, "ID", "left")
    n = F.col("n_declaraciones")
    return p.select(
        "*",
        safe_ratio("tot_imp_v_grav", "tot_v_grav_nta").alias("ratio_imp_vtas_vtas"),
        safe_ratio("tot_crt_aplicable", "tot_imp_c_cdc").alias("ratio_crt_imp_cmp"),
        safe_ratio(F.col("tot_v_grav_brt") - F.col("tot_v_grav_nta"), "tot_v_grav_brt").alias("ratio_nc_ventas"),
        safe_ratio("tot_cve_anulados", "tot_cve_emitidos").alias("ratio_anul_emit"),
        safe_ratio("tot_iva_pagado", "tot_iva_causado").alias("ratio_pago_causado"),
        safe_ratio("med_saldo_crt_acum", "tot_imp_v_grav").alias("ratio_saldo_iva_vtas"),
        *[F.try_divide(F.col(f"n_decl_{s}"), n).alias(f"pct_decl_{s}") for s in ("cero", "sustitutiva", "con_mora", "anul_alta", "nc_alta", "saldo_pos")],
        flag(F.col("tot_v_tc_cdc") > 0).alias("flg_exportador"),
        flag(F.col("tot_ret_efectuadas") > 0).alias("flg_agente_retenedor"),
        flag(F.col("tot_c_rimpe") > 0).alias("flg_compras_rimpe"),
        (F.col("n_decl_mensuales") + 6 * F.col("n_decl_semestrales")).alias("n_meses_cubiertos"),
        F.when(F.col("n_decl_mensuales") > F.col("n_decl_semestrales"), 1)
        .when(F.col("n_decl_semestrales") > F.col("n_decl_mensuales"), 2)
        .when((F.col("n_decl_mensuales") == F.col("n_decl_semestrales")) & (F.col("n_decl_mensuales") > 0), 3)
        .alias("tipo_decl_predominante"),
    )


def finalize_profile(profile: DataFrame, max_months: int = 72) -> tuple:
    """(active, inactive): taxpayers with no return inside a window are set aside.

    Active rows get months covered capped at ``max_months`` and the
    credit-note and credit ratios clamped to [0, 1].
    """
    inactive = profile.filter(F.col("med_factor_prop").isNull())
    active = profile.filter(F.col("med_factor_prop").isNotNull()).withColumns(
        {
            "n_meses_cubiertos": F.least(F.col("n_meses_cubiertos"), F.lit(max_months)),
            "ratio_nc_ventas": clamp("ratio_nc_ventas", 0.0, 1.0),
            "ratio_crt_imp_cmp": clamp("ratio_crt_imp_cmp", 0.0, 1.0),
        }
    )
    return active, inactive


# ---------------------------------------------------------------- stages


def staged_stage(ws: Workspace) -> DataFrame:
    """Staged cohort returns with measures, repaired voucher counts and the activity-window mark."""

    def build():
        staged = stage_returns(typed.vat_returns(ws), cohort_stage(ws), real_obligations_stage(ws), typed.exclusions(ws))
        # The window mark comes first: its shuffle by ID also serves the medians by ID and period kind.
        return repair_vouchers(mark_window(return_measures(staged)))

    return ws.stage("vat_staged_returns", build)


def windowed_stage(ws: Workspace) -> DataFrame:
    """Staged returns with the repaired voucher counts as their measures; the input of every VAT reduction."""
    return staged_stage(ws).drop(*[f"agr_{c}" for c in VOUCHERS]).withColumnsRenamed({c: f"agr_{c}" for c in VOUCHERS})


def profile_stage(ws: Workspace) -> DataFrame:
    return ws.stage("vat_profile", lambda: vat_profile_of(windowed_stage(ws)))


def active_profile_stage(ws: Workspace) -> DataFrame:
    def build():
        active, inactive = finalize_profile(profile_stage(ws))
        ws.stage("vat_inactive", lambda: inactive)
        return active

    return ws.stage("vat_profile_active", build)


# ---------------------------------------------------------------- jobs


_MEASURE_COLUMNS = ("ID", "periodo_yyyymm", "tipo_decl", *MEASURE_BOXES.keys())


def vat_measures(spark: SparkSession, root: str) -> DataFrame:
    """Per-return VAT measures of staged cohort returns."""
    return staged_stage(Workspace.of(spark, root)).select(*_MEASURE_COLUMNS)


def repair_voucher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Voucher counts with implausible values repaired; repaired and no-donor rows exported."""
    ws = Workspace.of(spark, root)
    rep = staged_stage(ws)
    cols = ["ID", "periodo_yyyymm", "tipo_decl", *VOUCHERS, *[F.col(f"agr_{c}").alias(f"{c}_orig") for c in VOUCHERS], "sin_donante"]
    write_report(rep.filter((F.col("_any_bad") == 1) | (F.col("sin_donante") == 1)).select(*cols), ws.new_path("vat_voucher_repairs_report"))
    return rep.select(*cols)


def vat_annual_panel(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sums of VAT measures inside each member's activity window."""
    ws = Workspace.of(spark, root)
    return ws.stage("vat_annual_panel", lambda: annual_panel(windowed_stage(ws)))


def vat_profile(spark: SparkSession, root: str) -> DataFrame:
    """VAT profile of every cohort member with staged returns."""
    return profile_stage(Workspace.of(spark, root))


def finalize_vat_profile(spark: SparkSession, root: str) -> DataFrame:
    """Active VAT profiles with capped months and clamped ratios; inactive ones are stored apart."""
    return active_profile_stage(Workspace.of(spark, root))


def inactive_members_of(windowed: DataFrame) -> DataFrame:
    """Return counts and period span of taxpayers none of whose returns lies inside an activity window."""
    return windowed.groupBy("ID").agg(
        F.count("*").alias("n_declaraciones"),
        F.count_if(F.col("declaracion_cero") == "S").alias("n_decl_cero"),
        F.count_if(F.col("sustitutiva_original") == "S").alias("n_decl_sustitutiva"),
        F.min("periodo_yyyymm").alias("periodo_primer_decl"),
        F.max("periodo_yyyymm").alias("periodo_ultimo_decl"),
        F.max("dentro_ventana").alias("_active"),
    ).filter("_active = 0").drop("_active")


def vat_inactive_members(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members that filed VAT returns but never showed any sales or purchases."""
    ws = Workspace.of(spark, root)
    return ws.stage("vat_inactive_members", lambda: inactive_members_of(windowed_stage(ws)))


def vat_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of the annual panel against the in-window returns, per measure."""
    ws = Workspace.of(spark, root)
    panel = vat_annual_panel(spark, root)
    win = windowed_stage(ws).filter(F.col("dentro_ventana") == 1)
    return reconcile(win, panel, {f"sa_{m}": (f"sa_{m}", f"agr_{m}") for m in PANEL_MEASURES})


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statement over the raw tables (registered as views under their own
# names) stating what the per-return measures contain; tests compare the job
# with it.


def _staged_box_sql(b: str) -> str:
    v = f"TRY_CAST(NULLIF(replace(trim(r.{b}), ',', '.'), '') AS DOUBLE)"
    if b == "fap_crt_tdf_2110":
        # A missing or above-one factor becomes 1.
        return f"(CASE WHEN {v} IS NULL OR {v} > 1 THEN 1.0 ELSE {v} END)"
    return f"coalesce({v}, 0)" if b in VAT_BOXES_ADDED_2024 else v


# Staged cohort returns with their year and measures.
VAT_MEASURE_ROWS_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
real AS (SELECT DISTINCT numero_ruc, anio_fiscal, mes_desde, mes_hasta FROM ({REAL_OBLIGATION_ROWS_SQL})),
r AS (
    SELECT v.*, c.ID, TRY_CAST(trim(v.anio_fiscal) AS INTEGER) AS anio,
           substr(v.periodo_fiscal_desde, 5, 2) AS md, substr(v.periodo_fiscal_hasta, 5, 2) AS mh
    FROM vat_returns v JOIN cohort c ON c.ID0 = v.numero_identificacion
    WHERE v.numero_identificacion NOT IN (SELECT numero_identificacion FROM exclusions)
)
SELECT r.ID, r.anio AS anio_fiscal, CAST(r.anio * 100 + TRY_CAST(r.mes_fiscal AS INTEGER) AS INTEGER) AS periodo_yyyymm,
       CAST(CASE WHEN r.md = r.mh THEN 1 WHEN (r.md = '01' AND r.mh = '06') OR (r.md = '07' AND r.mh = '12') THEN 2 END AS INTEGER)
           AS tipo_decl, r.md AS mes_desde, r.mh AS mes_hasta,
       """ + _sql_date("r.fecha_recepcion") + """ AS recibida, coalesce(r.sustitutiva_original IN ('S', 'SUSTITUTIVA'), false) AS sustitutiva,
""" + ",\n".join(
    "       " + " + ".join(_staged_box_sql(b) for b in boxes) + f" AS {name}" for name, boxes in MEASURE_BOXES.items()
) + """
FROM r
WHERE EXISTS (SELECT 1 FROM real o WHERE o.numero_ruc = r.numero_identificacion AND o.anio_fiscal = r.anio
              AND o.mes_desde = r.md AND o.mes_hasta = r.mh)
"""

VAT_MEASURES_SQL = f"SELECT * EXCLUDE (anio_fiscal, mes_desde, mes_hasta, recibida, sustitutiva) FROM ({VAT_MEASURE_ROWS_SQL})"

_MOVING_SQL = " OR ".join(f"{m} IS NULL OR {m} > 0" for m in MOVEMENT)

VAT_ANNUAL_PANEL_SQL = f"""
WITH m AS ({VAT_MEASURE_ROWS_SQL}),
w AS (
    SELECT ID, min(periodo_yyyymm) FILTER (WHERE {_MOVING_SQL}) AS p0, max(periodo_yyyymm) FILTER (WHERE {_MOVING_SQL}) AS p1
    FROM m GROUP BY ID
)
SELECT m.ID, m.anio_fiscal, CAST(count(*) AS BIGINT) AS n_decl,
""" + ",\n".join(f"       coalesce(sum(agr_{c}), 0) AS sa_{c}" for c in PANEL_MEASURES) + """
FROM m JOIN w ON w.ID = m.ID
WHERE w.p0 IS NOT NULL AND m.periodo_yyyymm BETWEEN w.p0 AND w.p1
GROUP BY m.ID, m.anio_fiscal
"""


def _voucher_limit_sql(c: str) -> str:
    lim = VoucherLimits()
    monthly, half = (lim.voided_monthly, lim.voided_half_year) if c == "cve_anulados" else (lim.issued_monthly, lim.issued_half_year)
    return f"CASE WHEN tipo_decl = 1 THEN {monthly} ELSE {half} END"


REPAIR_VOUCHER_COUNTS_SQL = f"""
WITH m AS ({VAT_MEASURES_SQL}),
b AS (
    SELECT *, """ + ", ".join(
    f"(agr_{c} IS NULL OR agr_{c} > {_voucher_limit_sql(c)}) AS bad_{c}" for c in ("cve_emitidos", "cve_anulados", "cve_recibidos")
) + """
    FROM m
), med AS (
    SELECT ID, tipo_decl, """ + ", ".join(
    f"quantile_cont(agr_{c}, 0.5) FILTER (WHERE NOT bad_{c}) AS med_{c}" for c in ("cve_emitidos", "cve_anulados", "cve_recibidos")
) + """
    FROM b GROUP BY ID, tipo_decl
)
SELECT b.ID, b.periodo_yyyymm, b.tipo_decl,
""" + ",\n".join(
    f"       CASE WHEN bad_{c} AND med_{c} IS NOT NULL THEN med_{c} ELSE agr_{c} END AS {c}" for c in ("cve_emitidos", "cve_anulados", "cve_recibidos")
) + ",\n" + ",\n".join(f"       agr_{c} AS {c}_orig" for c in ("cve_emitidos", "cve_anulados", "cve_recibidos")) + """,
       CAST(CASE WHEN """ + " OR ".join(f"(bad_{c} AND med_{c} IS NULL)" for c in ("cve_emitidos", "cve_anulados", "cve_recibidos")) + """
            THEN 1 ELSE 0 END AS INTEGER) AS sin_donante
FROM b LEFT JOIN med ON med.ID = b.ID AND med.tipo_decl IS NOT DISTINCT FROM b.tipo_decl
"""

VAT_RECONCILIATION_SQL = f"""
WITH m AS ({VAT_MEASURE_ROWS_SQL}),
w AS (
    SELECT ID, min(periodo_yyyymm) FILTER (WHERE {_MOVING_SQL}) AS p0, max(periodo_yyyymm) FILTER (WHERE {_MOVING_SQL}) AS p1
    FROM m GROUP BY ID
), inside AS (
    SELECT m.* FROM m JOIN w ON w.ID = m.ID WHERE w.p0 IS NOT NULL AND m.periodo_yyyymm BETWEEN w.p0 AND w.p1
), panel AS ({VAT_ANNUAL_PANEL_SQL}),
t AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT 'sa_{c}' AS medida, (SELECT coalesce(sum(CAST(sa_{c} AS DECIMAL(38, 6))), 0) FROM panel) AS total_panel, "
    f"(SELECT coalesce(sum(CAST(agr_{c} AS DECIMAL(38, 6))), 0) FROM inside) AS total_retornos"
    for c in PANEL_MEASURES
) + """
)
SELECT medida, CAST(total_panel AS DOUBLE) AS total_panel, CAST(total_retornos AS DOUBLE) AS total_retornos,
       CAST(total_panel - total_retornos AS DOUBLE) AS diferencia,
       CAST(CASE WHEN abs(total_panel - total_retornos) <= 1e-6 * greatest(1.0, abs(total_retornos)) THEN 1 ELSE 0 END AS INTEGER) AS ok
FROM t
"""
