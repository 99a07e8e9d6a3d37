"""VAT and income-tax withholdings of 2024: agent-to-party edges and both role profiles.

Withholding lines are the largest table and one agent holds about a tenth of
them, so lines are summed per (agent, party, month, code, class) before any
join. The joins then see one row per edge; adaptive execution splits any
partition that a very large agent still skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.functions.expr import clean_identifier, flag, recode
from fiscalflow.operators.relational import hhi
from fiscalflow.plans import typed
from fiscalflow.plans.cohort import COHORT_SQL, cohort_stage
from fiscalflow.plans.context import Workspace

VAT_CLASS = "IVA RETENCION "  # the class text carries a trailing space
ACTIVITY_CLASS = "ACTIVIDAD ECONOMICA"
VAT_CODES = ("1", "2", "3", "4", "5", "6", "9", "10", "11")
# Withholding rate (percent of the VAT) by VAT withholding code.
VAT_RATE_BY_CODE = {"9": 10, "10": 20, "1": 30, "11": 50, "2": 70, "3": 100, "4": 100, "5": 100, "6": 100}
RATE_BANDS = (10, 20, 30, 50, 70, 100)
VAT_RATE = 0.12
EDGE_KEY = ("informante", "informado", "mes_fiscal", "codigo_retencion", "clasificacion")


def withholding_edges_of(lines: DataFrame, registry: DataFrame, cohort: DataFrame) -> DataFrame:
    """Cleaned, summed and resolved edges with the VAT withholding rate."""
    df = lines.withColumn("informado", clean_identifier("informado"))
    df = df.filter(
        ((F.col("clasificacion") == VAT_CLASS) & F.col("codigo_retencion").isin(*VAT_CODES)) | (F.col("clasificacion") == ACTIVITY_CLASS)
    )
    edges = df.groupBy(*EDGE_KEY).agg(
        F.coalesce(F.sum("base_imponible"), F.lit(0.0)).alias("base_imponible"),
        F.coalesce(F.sum("valor_retenido"), F.lit(0.0)).alias("valor_retenido"),
    )
    reg = registry.select(F.col("numero_ruc").alias("informante")).distinct()
    edges = edges.join(reg, "informante", "left_semi")
    is_vat = F.col("clasificacion") == VAT_CLASS
    rate = F.when(is_vat, recode("codigo_retencion", VAT_RATE_BY_CODE)).cast("int")
    reg_party = registry.select(F.col("numero_ruc").alias("informado"), F.lit(1).alias("informado_registrado")).distinct()
    coh_party = cohort.select(F.col("ID0").alias("informado"), F.lit(1).alias("informado_cohorte"))
    coh_agent = cohort.select(F.col("ID0").alias("informante"), F.lit(1).alias("informante_cohorte"))
    out = edges.withColumn("tarifa_iva", rate).join(reg_party, "informado", "left").join(coh_party, "informado", "left").join(coh_agent, "informante", "left")
    return out.select(
        *EDGE_KEY, "base_imponible", "valor_retenido", "tarifa_iva",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("informado_registrado", "informado_cohorte", "informante_cohorte")],
    )


def _role_profile(edges: DataFrame, me: str, other: str, suffix: str) -> DataFrame:
    vat = F.col("tarifa_iva").isNotNull()
    base = edges.groupBy(me).agg(
        F.sum(F.when(vat, F.col("base_imponible")).otherwise(0.0)).alias("base_iva"),
        F.sum(F.when(vat, F.col("valor_retenido")).otherwise(0.0)).alias("ret_iva"),
        F.count_distinct(F.when(vat, F.col(other))).alias(f"_n_iva"),
        F.sum(F.when(~vat, F.col("base_imponible")).otherwise(0.0)).alias("base_renta"),
        F.sum(F.when(~vat, F.col("valor_retenido")).otherwise(0.0)).alias("ret_renta"),
        F.count_distinct(F.when(~vat, F.col(other))).alias(f"_n_renta"),
    )
    h_vat = hhi(edges.filter(vat), me, other, "valor_retenido", empty=0.0, prefix="_v").select(me, F.col("_vhhi").alias(f"hhi_iva_{suffix}"))
    h_inc = hhi(edges.filter(~vat), me, other, "valor_retenido", empty=0.0, prefix="_r").select(me, F.col("_rhhi").alias(f"hhi_renta_{suffix}"))
    out = base.join(h_vat, me, "left").join(h_inc, me, "left")
    return out.withColumns(
        {
            f"hhi_iva_{suffix}": F.coalesce(F.col(f"hhi_iva_{suffix}"), F.lit(0.0)),
            f"hhi_renta_{suffix}": F.coalesce(F.col(f"hhi_renta_{suffix}"), F.lit(0.0)),
            f"tasa_efe_iva_{suffix}": F.when(F.col("base_iva") > 0, F.try_divide(F.col("ret_iva"), F.col("base_iva") * VAT_RATE)),
        }
    )


def agent_profile_of(edges: DataFrame) -> DataFrame:
    """Per agent: VAT and income-tax totals, counterparties, HHI, active months, effective rate, rate shares."""
    vat = F.col("tarifa_iva").isNotNull()
    p = _role_profile(edges, "informante", "informado", "agr")
    extra = edges.groupBy("informante").agg(
        F.count_distinct(F.when(vat, F.col("mes_fiscal"))).alias("meses_activos_iva"),
        *[F.sum(F.when(F.col("tarifa_iva") == r, F.col("valor_retenido")).otherwise(0.0)).alias(f"_r{r}") for r in RATE_BANDS],
        F.sum(F.when(vat & (F.col("informado_registrado") == 1), F.col("valor_retenido")).otherwise(0.0)).alias("_reg"),
        F.sum(F.when(vat & (F.col("informado_cohorte") == 1), F.col("valor_retenido")).otherwise(0.0)).alias("_coh"),
    )
    out = p.join(extra, "informante")

    def share(c):
        return F.when(F.col("ret_iva") > 0, F.try_divide(F.col(c), F.col("ret_iva")))

    return out.select(
        "informante", "base_iva", "ret_iva", F.col("_n_iva").cast("bigint").alias("n_informados_iva"), "hhi_iva_agr",
        "base_renta", "ret_renta", F.col("_n_renta").cast("bigint").alias("n_informados_renta"), "hhi_renta_agr",
        F.col("meses_activos_iva").cast("bigint"), "tasa_efe_iva_agr",
        *[share(f"_r{r}").alias(f"sh_tarifa_{r}") for r in RATE_BANDS],
        share("_reg").alias("prop_registrados"), share("_coh").alias("prop_cohorte"),
    )


def party_profile_of(edges: DataFrame) -> DataFrame:
    """Per registered withheld party: totals, agent counts, HHI, effective rate, share from cohort agents."""
    e = edges.filter(F.col("informado_registrado") == 1)
    vat = F.col("tarifa_iva").isNotNull()
    p = _role_profile(e, "informado", "informante", "ard")
    coh = e.groupBy("informado").agg(F.sum(F.when(vat & (F.col("informante_cohorte") == 1), F.col("valor_retenido")).otherwise(0.0)).alias("_coh"))
    out = p.join(coh, "informado")
    return out.select(
        "informado", "base_iva", "ret_iva", F.col("_n_iva").cast("bigint").alias("n_agentes_iva"), "hhi_iva_ard",
        "base_renta", "ret_renta", F.col("_n_renta").cast("bigint").alias("n_agentes_renta"), "hhi_renta_ard",
        "tasa_efe_iva_ard", F.when(F.col("ret_iva") > 0, F.try_divide(F.col("_coh"), F.col("ret_iva"))).alias("prop_agentes_cohorte"),
    )


def withholding_profile_of(agent: DataFrame, party: DataFrame, cohort: DataFrame) -> DataFrame:
    """Both roles per cohort member; absent roles get zero amounts and counts, null rates."""
    a = agent.select(
        F.col("informante").alias("ID0"), F.col("base_iva").alias("base_iva_agr"), F.col("ret_iva").alias("ret_iva_agr"),
        "n_informados_iva", "hhi_iva_agr", "tasa_efe_iva_agr", F.col("base_renta").alias("base_renta_agr"),
        F.col("ret_renta").alias("ret_renta_agr"), F.lit(1).alias("_a"),
    )
    p = party.select(
        F.col("informado").alias("ID0"), F.col("base_iva").alias("base_iva_ard"), F.col("ret_iva").alias("ret_iva_ard"),
        "n_agentes_iva", "hhi_iva_ard", "tasa_efe_iva_ard", F.col("base_renta").alias("base_renta_ard"),
        F.col("ret_renta").alias("ret_renta_ard"), F.lit(1).alias("_p"),
    )
    out = cohort.select("ID0", "ID").join(a, "ID0", "left").join(p, "ID0", "left")
    zeros = ("base_iva_agr", "ret_iva_agr", "hhi_iva_agr", "base_renta_agr", "ret_renta_agr",
             "base_iva_ard", "ret_iva_ard", "hhi_iva_ard", "base_renta_ard", "ret_renta_ard")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in zeros})
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("n_informados_iva", "n_agentes_iva")})
    return out.select(
        "ID", "ret_iva_agr", "n_informados_iva", "hhi_iva_agr", "tasa_efe_iva_agr",
        "ret_iva_ard", "n_agentes_iva", "hhi_iva_ard", "tasa_efe_iva_ard",
        flag(F.col("_a").isNotNull()).alias("es_agente"), flag(F.col("_p").isNotNull()).alias("es_retenido"),
        "base_iva_agr", "base_renta_agr", "ret_renta_agr", "base_iva_ard", "base_renta_ard", "ret_renta_ard",
    )


# ---------------------------------------------------------------- stages and jobs


def edges_stage(ws: Workspace) -> DataFrame:
    return ws.stage("withholding_edges", lambda: withholding_edges_of(typed.withholdings(ws), typed.registry(ws), cohort_stage(ws)))


def agent_stage(ws: Workspace) -> DataFrame:
    return ws.stage("withholding_agent_profile", lambda: agent_profile_of(edges_stage(ws)))


def party_stage(ws: Workspace) -> DataFrame:
    return ws.stage("withheld_party_profile", lambda: party_profile_of(edges_stage(ws)))


def profile_full_stage(ws: Workspace) -> DataFrame:
    return ws.stage("withholding_profile_full", lambda: withholding_profile_of(agent_stage(ws), party_stage(ws), cohort_stage(ws)))


def ingest_withholdings(spark: SparkSession, root: str) -> DataFrame:
    """Withholding lines typed and stored, text kept as given."""
    ws = Workspace.of(spark, root)
    return ws.stage("withholdings_typed", lambda: typed.withholdings(ws))


def withholding_edges(spark: SparkSession, root: str) -> DataFrame:
    """Agent-to-party withholding edges of 2024 with rates and membership marks."""
    return edges_stage(Workspace.of(spark, root))


def withholding_agent_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each registered withholding agent."""
    return agent_stage(Workspace.of(spark, root))


def withheld_party_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of each registered withheld party."""
    return party_stage(Workspace.of(spark, root))


def withholding_profile(spark: SparkSession, root: str) -> DataFrame:
    """Both withholding roles of each cohort member in one row."""
    ws = Workspace.of(spark, root)
    cols = ["ID", "ret_iva_agr", "n_informados_iva", "hhi_iva_agr", "tasa_efe_iva_agr", "ret_iva_ard", "n_agentes_iva",
            "hhi_iva_ard", "tasa_efe_iva_ard", "es_agente", "es_retenido"]
    return ws.stage("withholding_profile", lambda: profile_full_stage(ws).select(*cols))


def top_withholding_agents(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k agents withholding the most VAT, ties by agent number."""
    ws = Workspace.of(spark, root)
    top = agent_stage(ws).orderBy(F.desc("ret_iva"), F.asc("informante")).limit(k)
    # The top-k result holds k rows, so numbering it with a global window is cheap.
    w = Window.orderBy(F.desc("ret_iva"), F.asc("informante"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "informante", "ret_iva", "n_informados_iva")


def approx_counterparties(spark: SparkSession, root: str, exact_below: int = 1000) -> DataFrame:
    """Distinct raw withheld parties per agent: exact for small agents, a HyperLogLog++ sketch for large ones.

    The sketch (relative standard deviation 1%) bounds memory per agent. An
    agent whose estimate is under twice ``exact_below`` gets an exact count
    from its distinct (agent, party) pairs instead; the margin keeps every
    agent with fewer than ``exact_below`` parties on the exact path.
    """
    ws = Workspace.of(spark, root)
    lines = ws.raw("withholdings").select("informante", "informado")
    est = lines.groupBy("informante").agg(
        F.approx_count_distinct("informado", 0.01).alias("_est"), F.count("*").cast("bigint").alias("n_lineas")
    )
    small = est.filter(F.col("_est") < exact_below * 2).select("informante")
    exact = lines.join(small, "informante", "left_semi").groupBy("informante").agg(F.count_distinct("informado").alias("_exact"))
    out = est.join(exact, "informante", "left")
    return out.select("informante", F.coalesce("_exact", "_est").cast("bigint").alias("n_informados_aprox"), "n_lineas")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the raw tables (registered as views under their own
# names) stating what the typed lines and the edge table contain; tests
# compare the jobs with them.

INGEST_WITHHOLDINGS_SQL = """
SELECT informante, informado, anio_emision AS anio_fiscal, lpad(trim(mes_emision), 2, '0') AS mes_fiscal,
       codigo_retencion, descripcion_concepto, clasificacion, marca_medio_emision,
       TRY_CAST(NULLIF(trim(base_imponible), '') AS DOUBLE) AS base_imponible,
       TRY_CAST(NULLIF(trim(valor_retenido), '') AS DOUBLE) AS valor_retenido
FROM withholdings
"""

WITHHOLDING_EDGES_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
lines AS (
    SELECT informante,
           trim(regexp_replace(regexp_replace(informado, '[^\\p{{L}}\\p{{N}} ]', '', 'g'), ' +', ' ', 'g')) AS informado,
           lpad(trim(mes_emision), 2, '0') AS mes_fiscal, codigo_retencion, clasificacion,
           TRY_CAST(NULLIF(trim(base_imponible), '') AS DOUBLE) AS base_imponible,
           TRY_CAST(NULLIF(trim(valor_retenido), '') AS DOUBLE) AS valor_retenido
    FROM withholdings
    WHERE (clasificacion = 'IVA RETENCION ' AND codigo_retencion IN ('1', '2', '3', '4', '5', '6', '9', '10', '11'))
       OR clasificacion = 'ACTIVIDAD ECONOMICA'
), edges AS (
    SELECT informante, informado, mes_fiscal, codigo_retencion, clasificacion,
           coalesce(sum(base_imponible), 0) AS base_imponible, coalesce(sum(valor_retenido), 0) AS valor_retenido
    FROM lines
    WHERE informante IN (SELECT numero_ruc FROM registry)
    GROUP BY informante, informado, mes_fiscal, codigo_retencion, clasificacion
)
SELECT e.*,
       CAST(CASE WHEN clasificacion = 'IVA RETENCION ' THEN
           CASE codigo_retencion WHEN '9' THEN 10 WHEN '10' THEN 20 WHEN '1' THEN 30 WHEN '11' THEN 50 WHEN '2' THEN 70
                WHEN '3' THEN 100 WHEN '4' THEN 100 WHEN '5' THEN 100 WHEN '6' THEN 100 END END AS INTEGER) AS tarifa_iva,
       CAST(coalesce(informado IN (SELECT numero_ruc FROM registry), false) AS INTEGER) AS informado_registrado,
       CAST(coalesce(informado IN (SELECT ID0 FROM cohort), false) AS INTEGER) AS informado_cohorte,
       CAST(coalesce(informante IN (SELECT ID0 FROM cohort), false) AS INTEGER) AS informante_cohorte
FROM edges e
"""

WITHHOLDING_AGENT_PROFILE_SQL = f"""
WITH e AS ({WITHHOLDING_EDGES_SQL}),
g AS (
    SELECT informante,
           coalesce(sum(base_imponible) FILTER (WHERE tarifa_iva IS NOT NULL), 0) AS base_iva,
           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva IS NOT NULL), 0) AS ret_iva,
           count(DISTINCT informado) FILTER (WHERE tarifa_iva IS NOT NULL) AS n_informados_iva,
           coalesce(sum(base_imponible) FILTER (WHERE tarifa_iva IS NULL), 0) AS base_renta,
           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva IS NULL), 0) AS ret_renta,
           count(DISTINCT informado) FILTER (WHERE tarifa_iva IS NULL) AS n_informados_renta,
           count(DISTINCT mes_fiscal) FILTER (WHERE tarifa_iva IS NOT NULL) AS meses_activos_iva,
""" + ",\n".join(
    f"           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva = {r}), 0) AS r{r}" for r in (10, 20, 30, 50, 70, 100)
) + """,
           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva IS NOT NULL AND informado_registrado = 1), 0) AS r_reg,
           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva IS NOT NULL AND informado_cohorte = 1), 0) AS r_coh
    FROM e GROUP BY informante
), pv AS (
    SELECT informante, informado, tarifa_iva IS NOT NULL AS vat, sum(valor_retenido) AS x FROM e GROUP BY informante, informado, vat
), h AS (
    SELECT informante,
           coalesce(CASE WHEN sum(x) FILTER (WHERE vat) > 0
                         THEN sum(x * x) FILTER (WHERE vat) / (sum(x) FILTER (WHERE vat) * sum(x) FILTER (WHERE vat)) END, 0) AS hv,
           coalesce(CASE WHEN sum(x) FILTER (WHERE NOT vat) > 0
                         THEN sum(x * x) FILTER (WHERE NOT vat) / (sum(x) FILTER (WHERE NOT vat) * sum(x) FILTER (WHERE NOT vat)) END, 0) AS hr
    FROM pv GROUP BY informante
)
SELECT g.informante, base_iva, ret_iva, CAST(n_informados_iva AS BIGINT) AS n_informados_iva, h.hv AS hhi_iva_agr,
       base_renta, ret_renta, CAST(n_informados_renta AS BIGINT) AS n_informados_renta, h.hr AS hhi_renta_agr,
       CAST(meses_activos_iva AS BIGINT) AS meses_activos_iva,
       CASE WHEN base_iva > 0 THEN ret_iva / (base_iva * 0.12) END AS tasa_efe_iva_agr,
""" + ",\n".join(
    f"       CASE WHEN ret_iva > 0 THEN r{r} / ret_iva END AS sh_tarifa_{r}" for r in (10, 20, 30, 50, 70, 100)
) + """,
       CASE WHEN ret_iva > 0 THEN r_reg / ret_iva END AS prop_registrados,
       CASE WHEN ret_iva > 0 THEN r_coh / ret_iva END AS prop_cohorte
FROM g JOIN h ON h.informante = g.informante
"""

TOP_WITHHOLDING_AGENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ret_iva DESC, informante ASC) AS INTEGER) AS rank, informante, ret_iva, n_informados_iva
FROM ({WITHHOLDING_AGENT_PROFILE_SQL})
ORDER BY ret_iva DESC, informante ASC
LIMIT 20
"""

WITHHELD_PARTY_PROFILE_SQL = f"""
WITH e AS (SELECT * FROM ({WITHHOLDING_EDGES_SQL}) WHERE informado_registrado = 1),
g AS (
    SELECT informado,
           coalesce(sum(base_imponible) FILTER (WHERE tarifa_iva IS NOT NULL), 0) AS base_iva,
           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva IS NOT NULL), 0) AS ret_iva,
           count(DISTINCT informante) FILTER (WHERE tarifa_iva IS NOT NULL) AS n_agentes_iva,
           coalesce(sum(base_imponible) FILTER (WHERE tarifa_iva IS NULL), 0) AS base_renta,
           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva IS NULL), 0) AS ret_renta,
           count(DISTINCT informante) FILTER (WHERE tarifa_iva IS NULL) AS n_agentes_renta,
           coalesce(sum(valor_retenido) FILTER (WHERE tarifa_iva IS NOT NULL AND informante_cohorte = 1), 0) AS r_coh
    FROM e GROUP BY informado
), pv AS (
    SELECT informado, informante, tarifa_iva IS NOT NULL AS vat, sum(valor_retenido) AS x FROM e GROUP BY informado, informante, vat
), h AS (
    SELECT informado,
           coalesce(CASE WHEN sum(x) FILTER (WHERE vat) > 0
                         THEN sum(x * x) FILTER (WHERE vat) / (sum(x) FILTER (WHERE vat) * sum(x) FILTER (WHERE vat)) END, 0) AS hv,
           coalesce(CASE WHEN sum(x) FILTER (WHERE NOT vat) > 0
                         THEN sum(x * x) FILTER (WHERE NOT vat) / (sum(x) FILTER (WHERE NOT vat) * sum(x) FILTER (WHERE NOT vat)) END, 0) AS hr
    FROM pv GROUP BY informado
)
SELECT g.informado, base_iva, ret_iva, CAST(n_agentes_iva AS BIGINT) AS n_agentes_iva, h.hv AS hhi_iva_ard,
       base_renta, ret_renta, CAST(n_agentes_renta AS BIGINT) AS n_agentes_renta, h.hr AS hhi_renta_ard,
       CASE WHEN base_iva > 0 THEN ret_iva / (base_iva * 0.12) END AS tasa_efe_iva_ard,
       CASE WHEN ret_iva > 0 THEN r_coh / ret_iva END AS prop_agentes_cohorte
FROM g JOIN h ON h.informado = g.informado
"""

WITHHOLDING_PROFILE_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
a AS ({WITHHOLDING_AGENT_PROFILE_SQL}),
p AS ({WITHHELD_PARTY_PROFILE_SQL})
SELECT c.ID,
       coalesce(a.ret_iva, 0) AS ret_iva_agr, CAST(coalesce(a.n_informados_iva, 0) AS BIGINT) AS n_informados_iva,
       coalesce(a.hhi_iva_agr, 0) AS hhi_iva_agr, a.tasa_efe_iva_agr,
       coalesce(p.ret_iva, 0) AS ret_iva_ard, CAST(coalesce(p.n_agentes_iva, 0) AS BIGINT) AS n_agentes_iva,
       coalesce(p.hhi_iva_ard, 0) AS hhi_iva_ard, p.tasa_efe_iva_ard,
       CAST(a.informante IS NOT NULL AS INTEGER) AS es_agente, CAST(p.informado IS NOT NULL AS INTEGER) AS es_retenido
FROM cohort c
LEFT JOIN a ON a.informante = c.ID0
LEFT JOIN p ON p.informado = c.ID0
"""
