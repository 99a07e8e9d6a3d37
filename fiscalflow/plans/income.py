"""Income-tax returns: one schema for both forms, cleaned ratios, and a profile per member.

Yearly caps use exact type-2 percentiles per fiscal year. A year is a huge
group (a sixth of all returns), so the percentiles come from the
range-partitioned rank operator, never from sorting a year in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import flag, log1p_pos, negative_part, positive_part, safe_ratio
from fiscalflow.operators.quality import describe_shape
from fiscalflow.operators.relational import quantiles, stack, winsorize
from fiscalflow.plans import typed
from fiscalflow.plans.cohort import COHORT_SQL, cohort_stage, keys_stage
from fiscalflow.plans.context import Workspace
from fiscalflow.plans.registry import attributes_stage
from fiscalflow.session import stored

HARMONIZED = (
    "activo_corriente", "activo", "pasivo_corriente", "pasivo", "patrimonio", "ingresos", "costos", "utilidad",
    "perdida", "utilidad_gravable", "perdida_tributaria", "base_imponible", "impuesto", "retenido", "saldo_pagar",
)

# Corporate form: each harmonized field is one box.
CORPORATE_MAP = {
    "activo_corriente": "total_activo_corriente_470", "activo": "total_activo_1080",
    "pasivo_corriente": "tot_pasivos_corrientes_1340", "pasivo": "total_pasivos_1620",
    "patrimonio": "total_patrimonio_neto_1780", "ingresos": "total_ingresos_1930",
    "costos": "totas_costos_gastos_3380", "utilidad": "utilidad_ejercicio_3420",
    "perdida": "perdida_ejercicio_3430", "utilidad_gravable": "utilidad_gravable_3560",
    "perdida_tributaria": "perdida_3570", "base_imponible": "utilidad_gravable_3560",
    "impuesto": "impuesto_renta_causado_3600", "retenido": "ret_fuente_eje_fiscal_3620",
    "saldo_pagar": "subtotal_imp_apa_3662",
}

CAPPED_AMOUNTS = ("ingresos", "costos", "utilidad", "utilidad_gravable", "impuesto", "retenido")
CAPPED_RATIOS = ("margen_operativo", "costos_ingresos", "carga_efectiva_ir", "roa", "endeudamiento",
                 "apalancamiento", "liquidez_corriente", "rotacion_activos")


@dataclass(frozen=True)
class IncomeRules:
    cost_outlier: float = 1e9
    amount_cap: float = 0.995
    ratio_low: float = 0.01
    ratio_high: float = 0.99


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def harmonize_personal(df: DataFrame) -> DataFrame:
    """Personal-form returns on the common schema; dependent-work net income is split into profit and loss."""
    net = _z("sub_ing_rgr_tyc_srd_3200") - _z("sub_gto_ded_tyc_srd_3210")
    return df.select(
        "numero_identificacion", "anio_fiscal", F.lit("P").alias("forma"),
        _z("tot_act_corriente_410").alias("activo_corriente"),
        _z("total_activo_830").alias("activo"),
        _z("tot_pasivo_corriente_1030").alias("pasivo_corriente"),
        _z("total_pasivo_1310").alias("pasivo"),
        _z("tot_patrimonio_neto_1330").alias("patrimonio"),
        (_z("total_ingresos_1440") + _z("sub_ing_rgr_tyc_srd_3200")).alias("ingresos"),
        (_z("total_costos_gastos_2760") + _z("sub_gto_ded_tyc_srd_3210")).alias("costos"),
        (_z("utilidad_neta_ejercicio_2800") + positive_part(net)).alias("utilidad"),
        (_z("perdida_ejercicio_2810") + negative_part(net)).alias("perdida"),
        (_z("utilidad_gravable_2970") + positive_part(net)).alias("utilidad_gravable"),
        (_z("perdida_2980") + negative_part(net)).alias("perdida_tributaria"),
        _z("base_imponible_3480").alias("base_imponible"),
        _z("imp_renta_causado_3490").alias("impuesto"),
        _z("rfn_qlr_eje_fiscal_3510").alias("retenido"),
        _z("subtotal_imp_apa_3562").alias("saldo_pagar"),
    )


def harmonize_corporate(df: DataFrame) -> DataFrame:
    """Corporate-form returns on the common schema."""
    return df.select(
        "numero_identificacion", "anio_fiscal", F.lit("C").alias("forma"),
        *[_z(CORPORATE_MAP[f]).alias(f) for f in HARMONIZED],
    )


def harmonize(personal: DataFrame, corporate: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Both forms stacked; with ``keys`` (ID0, ID, codigo_opera_area) each form is kept only for its type."""
    p, c = harmonize_personal(personal), harmonize_corporate(corporate)
    if keys is None:
        return stack([p, c])
    k = keys.select(F.col("ID0").alias("numero_identificacion"), "ID", "codigo_opera_area")
    p = p.join(k, "numero_identificacion").filter(F.col("codigo_opera_area").startswith("1"))
    c = c.join(k, "numero_identificacion").filter(F.col("codigo_opera_area").startswith("2"))
    return stack([p, c]).select("ID", "anio_fiscal", "forma", *HARMONIZED)


def winsorize_by_year(df: DataFrame, cols, low: float | None, high: float, by: str = "anio_fiscal") -> DataFrame:
    """Cap each column at its type-2 percentiles within ``by``; null stays null."""
    return winsorize(df, cols, [by], low, high, method="type2")


def uncapped_ratios_of(returns: DataFrame, bookkeeping: DataFrame, rules: IncomeRules = IncomeRules()) -> DataFrame:
    """Per-return cleaning, capped amounts, flags and ratios as they come out.

    ``bookkeeping`` holds (ID, obligado) with obligado 1 for taxpayers that
    keep books; only they get the balance-sheet ratios.
    """
    df = returns.join(bookkeeping, "ID", "left").withColumn("obligado", F.coalesce("obligado", F.lit(0)))
    df = df.withColumn("costos", F.when(F.col("costos") < 0, F.lit(0.0)).otherwise(F.col("costos")))
    df = df.withColumn("outlier_costos", flag(F.col("costos") > rules.cost_outlier))
    out = F.col("outlier_costos") == 1
    df = df.withColumns({c: F.when(out, F.lit(None).cast("double")).otherwise(F.col(c)) for c in ("costos", "perdida", "perdida_tributaria")})
    df = winsorize_by_year(df, CAPPED_AMOUNTS, None, rules.amount_cap)
    books = F.col("obligado") == 1
    mx = F.greatest("impuesto", "retenido")
    return df.select(
        "*",
        flag(F.col("patrimonio") < 0).alias("flag_patrimonio_negativo"),
        flag(F.col("saldo_pagar") > 0).alias("flag_saldo_pagar_anio"),
        flag(F.col("perdida_tributaria") > 0).alias("flag_perdida_trib"),
        flag(F.col("perdida") > 0).alias("flag_perdida_cont"),
        safe_ratio("utilidad", "ingresos").alias("margen_operativo"),
        safe_ratio("costos", "ingresos").alias("costos_ingresos"),
        safe_ratio("impuesto", "utilidad_gravable").alias("carga_efectiva_ir"),
        F.when(mx > 0, F.try_divide(F.col("retenido") - F.col("impuesto"), mx)).alias("gap_ret_ir"),
        safe_ratio("utilidad", "activo", books).alias("roa"),
        safe_ratio("pasivo", "activo", books).alias("endeudamiento"),
        safe_ratio("pasivo", "patrimonio", books).alias("apalancamiento"),
        safe_ratio("activo_corriente", "pasivo_corriente", books).alias("liquidez_corriente"),
        safe_ratio("ingresos", "activo", books).alias("rotacion_activos"),
    )


def income_ratios_of(returns: DataFrame, bookkeeping: DataFrame, rules: IncomeRules = IncomeRules()) -> DataFrame:
    """Cleaned returns with flags, capped amounts and capped ratios."""
    return winsorize_by_year(uncapped_ratios_of(returns, bookkeeping, rules), CAPPED_RATIOS, rules.ratio_low, rules.ratio_high)


def audit_cases_of(returns: DataFrame, bookkeeping: DataFrame, rules: IncomeRules = IncomeRules()) -> DataFrame:
    """Returns with absurd costs or a ratio outside its year's usual range, one row per return and reason.

    The amounts shown are those of the return as filed.
    """
    shown = ("ingresos", "costos", "perdida", "perdida_tributaria")
    filed = returns.withColumn("_filed", F.struct(*shown))
    case = ("ID", "anio_fiscal", "forma")
    costs = filed.filter(F.col("costos") > rules.cost_outlier).select(*case, F.lit("costos").alias("motivo"), F.col("costos").alias("valor"), "_filed")
    ratios = F.array(*[F.struct(F.lit(c).alias("motivo"), F.col(c).cast("double").alias("valor")) for c in CAPPED_RATIOS])
    long = stored(uncapped_ratios_of(filed, bookkeeping, rules).select(*case, "_filed", F.inline(ratios)).filter("valor is not null"), "income-ratios")
    limits = quantiles(long, ["anio_fiscal", "motivo"], "valor", {"_low": rules.ratio_low, "_high": rules.ratio_high}, method="type2").drop("n")
    # Limits are one row per year and ratio.
    odd = long.join(limits, ["anio_fiscal", "motivo"]).filter("valor < _low or valor > _high")
    return costs.unionByName(odd.select(*costs.columns)).select(*case, "motivo", "valor", "_filed.*")


def income_profile_of(ratios: DataFrame) -> DataFrame:
    """Means, first/last-year values, trends, loss and tax-due counts, span and flags per ID."""
    span = ratios.groupBy("ID").agg(F.min("anio_fiscal").alias("_y0"), F.max("anio_fiscal").alias("_y1"))
    d = ratios.join(span, "ID")
    last = F.col("anio_fiscal") == F.col("_y1")
    first = F.col("anio_fiscal") == F.col("_y0")
    means = {
        "margen_operativo_avg": "margen_operativo", "costos_ingresos_avg": "costos_ingresos",
        "carga_efectiva_ir_avg": "carga_efectiva_ir", "gap_ret_ir_avg": "gap_ret_ir", "I_ingresos_avg": "ingresos",
        "T_IRC_avg": "impuesto", "T_Retenciones_avg": "retenido", "RT_utilidadgravable_avg": "utilidad_gravable",
        "T_Baseimponible_avg": "base_imponible", "roa_avg": "roa", "endeudamiento_avg": "endeudamiento",
        "apalancamiento_avg": "apalancamiento", "liquidez_avg": "liquidez_corriente", "rotacion_avg": "rotacion_activos",
    }
    g = d.groupBy("ID").agg(
        *[F.avg(c).alias(o) for o, c in means.items()],
        F.avg(F.when(last, F.col("margen_operativo"))).alias("margen_ultimo"),
        F.avg(F.when(last, F.col("carga_efectiva_ir"))).alias("carga_ir_ultimo"),
        F.avg(F.when(last, F.col("ingresos"))).alias("ingresos_ultimo"),
        F.avg(F.when(last, F.col("impuesto"))).alias("irc_ultimo"),
        F.avg(F.when(last, F.col("utilidad_gravable"))).alias("ugravable_ultimo"),
        F.avg(F.when(first, F.col("margen_operativo"))).alias("margen_primero"),
        F.avg(F.when(first, F.col("ingresos"))).alias("ingresos_primero"),
        F.sum("flag_perdida_trib").cast("bigint").alias("n_anios_perdida_trib"),
        F.sum("flag_perdida_cont").cast("bigint").alias("n_anios_perdida_cont"),
        F.sum("flag_saldo_pagar_anio").cast("bigint").alias("n_anios_saldo_pagar"),
        F.max("flag_patrimonio_negativo").alias("flag_patrimonio_neg_alguno"),
        F.max("outlier_costos").alias("outlier_costos"),
        F.count("anio_fiscal").cast("bigint").alias("n_decl_renta"),
        F.max("obligado").alias("obligado"),
        F.min_by("forma", F.struct("anio_fiscal", "forma")).alias("forma"),
        F.min("anio_fiscal").alias("anio_primero"),
        F.max("anio_fiscal").alias("anio_ultimo"),
    )
    return g.select(
        "*",
        (F.col("ingresos_ultimo") - F.col("ingresos_primero")).alias("tendencia_ingresos"),
        (F.col("margen_ultimo") - F.col("margen_primero")).alias("tendencia_margen"),
        F.try_divide(F.col("n_anios_perdida_trib"), F.col("n_decl_renta")).alias("prop_anios_perdida"),
        (F.col("anio_ultimo") - F.col("anio_primero") + 1).alias("anios_cubiertos"),
        flag(F.col("n_anios_saldo_pagar") > 0).alias("flag_irc_saldo_pagar"),
        flag((F.col("obligado") == 1) & F.col("roa_avg").isNull()).alias("flag_obligado_sin_balance"),
    )


# ---------------------------------------------------------------- stages and jobs


def harmonized_stage(ws: Workspace) -> DataFrame:
    def build():
        members = keys_stage(ws).join(cohort_stage(ws).select("ID"), "ID")
        return harmonize(typed.income_personal(ws), typed.income_corporate(ws), members)

    return ws.stage("income_harmonized", build)


def bookkeeping_of(ws: Workspace) -> DataFrame:
    """(ID, obligado): whether each member has to keep books."""
    return attributes_stage(ws).select("ID", F.col("flag_obligado_contab").alias("obligado"))


def ratios_stage(ws: Workspace) -> DataFrame:
    return ws.stage("income_ratios", lambda: income_ratios_of(harmonized_stage(ws), bookkeeping_of(ws)))


def profile_stage(ws: Workspace) -> DataFrame:
    return ws.stage("income_profile", lambda: income_profile_of(ratios_stage(ws)))


def all_income_returns(ws: Workspace) -> DataFrame:
    """Both forms on the common schema for every filer (no cohort filter)."""
    return harmonize(typed.income_personal(ws), typed.income_corporate(ws))


def income_audit_cases(spark: SparkSession, root: str) -> DataFrame:
    """Income returns set aside for review, with the reason."""
    ws = Workspace.of(spark, root)
    return ws.stage("income_audit_cases", lambda: audit_cases_of(harmonized_stage(ws), bookkeeping_of(ws)))


def harmonize_income_returns(spark: SparkSession, root: str) -> DataFrame:
    """Income returns of cohort members on one schema, each form kept for its taxpayer type."""
    return harmonized_stage(Workspace.of(spark, root))


def income_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned income returns with capped amounts, flags and capped ratios."""
    return ratios_stage(Workspace.of(spark, root))


def income_profile(spark: SparkSession, root: str) -> DataFrame:
    """Income-tax profile of each cohort member with returns."""
    return profile_stage(Workspace.of(spark, root))


def approx_income_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate yearly income percentiles, from a bounded-memory sketch per year."""
    ws = Workspace.of(spark, root)
    inc = all_income_returns(ws).filter(F.col("ingresos").isNotNull())
    # accuracy 10000 keeps the rank error within 1/10000 of n, inside the 0.001 n bound.
    q = F.percentile_approx("ingresos", [0.01, 0.50, 0.99, 0.995], 10000)
    g = inc.groupBy("anio_fiscal").agg(F.count("*").cast("bigint").alias("n"), q.alias("_q"))
    return g.select("anio_fiscal", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p1", "p50", "p99", "p995"))])


def income_shape(spark: SparkSession, root: str) -> DataFrame:
    """Moments, skewness and kurtosis of yearly income in both conventions, raw and after log."""
    ws = Workspace.of(spark, root)
    inc = all_income_returns(ws).filter(F.col("ingresos").isNotNull())
    both = inc.select("anio_fiscal", F.lit("raw").alias("escala"), F.col("ingresos").alias("x")).unionByName(
        inc.select("anio_fiscal", F.lit("log").alias("escala"), log1p_pos("ingresos").alias("x"))
    )
    return describe_shape(both, ["anio_fiscal", "escala"], "x")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statement over the raw tables (registered as views under their own
# names) stating what the stacked income returns contain; tests compare the
# job with it.


def _box_sql(b: str) -> str:
    return f"coalesce(TRY_CAST(NULLIF(replace(trim({b}), ',', '.'), '') AS DOUBLE), 0)"


_NET = f"({_box_sql('sub_ing_rgr_tyc_srd_3200')} - {_box_sql('sub_gto_ded_tyc_srd_3210')})"

HARMONIZE_INCOME_RETURNS_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
keys AS (SELECT c.ID0, c.ID, r.codigo_opera_area FROM cohort c JOIN registry r ON r.numero_ruc = c.ID0)
SELECT k.ID, TRY_CAST(trim(p.anio_fiscal) AS INTEGER) AS anio_fiscal, 'P' AS forma,
       {_box_sql('tot_act_corriente_410')} AS activo_corriente, {_box_sql('total_activo_830')} AS activo,
       {_box_sql('tot_pasivo_corriente_1030')} AS pasivo_corriente, {_box_sql('total_pasivo_1310')} AS pasivo,
       {_box_sql('tot_patrimonio_neto_1330')} AS patrimonio,
       {_box_sql('total_ingresos_1440')} + {_box_sql('sub_ing_rgr_tyc_srd_3200')} AS ingresos,
       {_box_sql('total_costos_gastos_2760')} + {_box_sql('sub_gto_ded_tyc_srd_3210')} AS costos,
       {_box_sql('utilidad_neta_ejercicio_2800')} + greatest({_NET}, 0) AS utilidad,
       {_box_sql('perdida_ejercicio_2810')} + greatest(-{_NET}, 0) AS perdida,
       {_box_sql('utilidad_gravable_2970')} + greatest({_NET}, 0) AS utilidad_gravable,
       {_box_sql('perdida_2980')} + greatest(-{_NET}, 0) AS perdida_tributaria,
       {_box_sql('base_imponible_3480')} AS base_imponible, {_box_sql('imp_renta_causado_3490')} AS impuesto,
       {_box_sql('rfn_qlr_eje_fiscal_3510')} AS retenido, {_box_sql('subtotal_imp_apa_3562')} AS saldo_pagar
FROM income_personal p JOIN keys k ON k.ID0 = p.numero_identificacion
WHERE starts_with(k.codigo_opera_area, '1')
UNION ALL
SELECT k.ID, TRY_CAST(trim(c.anio_fiscal) AS INTEGER), 'C',
""" + ",\n".join(f"       {_box_sql(CORPORATE_MAP[f])}" for f in HARMONIZED) + """
FROM income_corporate c JOIN keys k ON k.ID0 = c.numero_identificacion
WHERE starts_with(k.codigo_opera_area, '2')
"""

# Both forms on the common schema for every filer (no cohort or type filter).
ALL_INCOME_RETURNS_SQL = f"""
SELECT TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal,
       {_box_sql('total_ingresos_1440')} + {_box_sql('sub_ing_rgr_tyc_srd_3200')} AS ingresos
FROM income_personal
UNION ALL
SELECT TRY_CAST(trim(anio_fiscal) AS INTEGER), {_box_sql(CORPORATE_MAP['ingresos'])} FROM income_corporate
"""

INCOME_SHAPE_SQL = f"""
WITH v AS (
    SELECT anio_fiscal, 'raw' AS escala, ingresos AS x FROM ({ALL_INCOME_RETURNS_SQL}) WHERE ingresos IS NOT NULL
    UNION ALL
    SELECT anio_fiscal, 'log', ln(1 + greatest(ingresos, 0)) FROM ({ALL_INCOME_RETURNS_SQL}) WHERE ingresos IS NOT NULL
), m AS (SELECT anio_fiscal, escala, avg(x) AS mu FROM v GROUP BY anio_fiscal, escala),
c AS (
    SELECT v.anio_fiscal, v.escala, count(*) AS n, max(m.mu) AS mean, stddev_samp(v.x) AS sd,
           avg(power(v.x - m.mu, 2)) AS m2, avg(power(v.x - m.mu, 3)) AS m3, avg(power(v.x - m.mu, 4)) AS m4
    FROM v JOIN m ON m.anio_fiscal = v.anio_fiscal AND m.escala = v.escala
    GROUP BY v.anio_fiscal, v.escala
)
SELECT anio_fiscal, escala, CAST(n AS BIGINT) AS n, mean, sd,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
       CASE WHEN m2 > 0 AND n > 2 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS G1,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) END AS kurtosis
FROM c
"""
