"""Taxpayer keys, real filing obligations and the study cohort.

The cohort is every registered, non-public taxpayer with at least
``min_filings`` VAT return periods that match a real obligation and that
issues electronic invoices. Every profile job starts from it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import flag, parse_int
from fiscalflow.operators.quality import duplicate_conflicts
from fiscalflow.operators.relational import assert_unique, dense_id, keep_by_priority, quantiles
from fiscalflow.plans import typed
from fiscalflow.plans.context import Workspace
from fiscalflow.sources import ingest
from fiscalflow.sources.io import write_table

OBLIGATION_KEY = ("numero_ruc", "anio_fiscal", "mes_desde", "mes_hasta", "codigo_obligacion_tributaria")
PERIOD_KEY = ("anio_fiscal", "mes_desde", "mes_hasta")

# Status texts of an obligation, compared exactly.
EXCUSED = "Justificado"
FILED = "No Omiso"
NOT_FILED = "Si Omiso"


@dataclass(frozen=True)
class CohortRules:
    min_filings: int = 12
    # Type-code prefixes of public bodies, left out of the study.
    public_area_prefixes: tuple = ("22", "23")
    invoice_year: int = 2024
    invoice_doc_types: tuple = (1, 4, 5)

    def stage(self, name: str) -> str:
        """Name of a stage table that depends on these rules; other rules get a table of their own."""
        return name if self == CohortRules() else f"{name}-{hashlib.sha1(repr(self).encode()).hexdigest()[:10]}"


# ---------------------------------------------------------------- operators


def number_taxpayers(registry: DataFrame) -> DataFrame:
    """ID0 (taxpayer number), dense ID in ascending ID0 order, and type code."""
    base = registry.select(F.col("numero_ruc").alias("ID0"), "codigo_opera_area")
    return dense_id(base, "ID0").select("ID0", "ID", "codigo_opera_area")


def status_priority(c: str = "cumplimiento"):
    """Excused first, then filed, then anything else."""
    return F.when(F.col(c) == EXCUSED, 0).when(F.col(c) == FILED, 1).otherwise(2)


def reduce_obligations(obligations: DataFrame) -> DataFrame:
    """One row per obligation key by status priority, then drop excused periods.

    Keeping the excused row first means that an excused duplicate cancels the
    whole period.
    """
    kept = keep_by_priority(
        obligations,
        OBLIGATION_KEY,
        status_priority(),
        tiebreak=("fecha_cumplimiento", "tiempo_demora", "tardio_flag", "fechavencimiento"),
    )
    return kept.filter(F.coalesce(F.col("cumplimiento") != EXCUSED, F.lit(True)))


def invoice_sellers(invoices_raw: DataFrame, rules: CohortRules = CohortRules()) -> DataFrame:
    """Distinct sellers with e-invoices of the rule year and document types."""
    return (
        invoices_raw.filter(
            (parse_int("anio_emision") == rules.invoice_year)
            & parse_int("cod_ope_tipo_documento_adm").isin(*rules.invoice_doc_types)
        )
        .select(F.col("ruc_vendedor").alias("numero_ruc"))
        .distinct()
    )


def return_periods(vat: DataFrame) -> DataFrame:
    """Distinct (taxpayer, year, from-month, to-month) of the VAT returns."""
    return vat.select(F.col("numero_identificacion").alias("numero_ruc"), *PERIOD_KEY).distinct()


def taxpayer_funnel_table(vat: DataFrame, real_obl: DataFrame, registry: DataFrame, invoices_raw: DataFrame, rules: CohortRules) -> DataFrame:
    """One row per taxpayer with returns: period counts and each filter's outcome."""
    periods = return_periods(vat)
    obligated = real_obl.select("numero_ruc", *PERIOD_KEY).distinct().withColumn("_m", F.lit(1))
    marked = periods.join(obligated, ["numero_ruc", *PERIOD_KEY], "left")
    per = marked.groupBy("numero_ruc").agg(
        F.count("*").alias("n_all"),
        F.count("_m").alias("n_matched"),
    )
    area = F.coalesce(F.col("codigo_opera_area"), F.lit(""))
    public = None
    for p in rules.public_area_prefixes:
        cond = area.startswith(p)
        public = cond if public is None else (public | cond)
    reg = registry.select("numero_ruc", flag(~public).alias("area_ok"), F.lit(1).alias("in_registry"))
    sellers = invoice_sellers(invoices_raw, rules).withColumn("is_seller", F.lit(1))
    out = per.join(reg, "numero_ruc", "left").join(sellers, "numero_ruc", "left")
    return out.select(
        "numero_ruc", "n_all", "n_matched",
        F.coalesce("in_registry", F.lit(0)).alias("in_registry"),
        F.coalesce("area_ok", F.lit(0)).alias("area_ok"),
        F.coalesce("is_seller", F.lit(0)).alias("is_seller"),
    )


def funnel_counts(table: DataFrame, rules: CohortRules) -> DataFrame:
    """Rows (distinct periods) and taxpayers left after each cohort filter, in one pass."""
    s2 = F.col("n_matched") > 0
    s3 = s2 & (F.col("in_registry") == 1)
    s4 = s3 & (F.col("area_ok") == 1)
    s5 = s4 & (F.col("n_matched") >= rules.min_filings)
    s6 = s5 & (F.col("is_seller") == 1)
    stages = [(1, F.lit(True), "n_all"), (2, s2, "n_matched"), (3, s3, "n_matched"), (4, s4, "n_matched"), (5, s5, "n_matched"), (6, s6, "n_matched")]
    aggs = []
    for i, cond, rows in stages:
        aggs += [
            F.coalesce(F.sum(F.when(cond, F.col(rows))), F.lit(0)).cast("bigint").alias(f"r{i}"),
            F.count_if(cond).cast("bigint").alias(f"t{i}"),
        ]
    wide = table.agg(*aggs)
    pairs = ", ".join(f"{i}, r{i}, t{i}" for i, _, _ in stages)
    return wide.selectExpr(f"stack({len(stages)}, {pairs}) as (etapa, n_filas, n_contribuyentes)").select(
        F.col("etapa").cast("int"), "n_filas", "n_contribuyentes"
    )


def cohort_from_funnel(table: DataFrame, keys: DataFrame, rules: CohortRules) -> DataFrame:
    """Cohort members (ID0, ID) from the per-taxpayer funnel table."""
    kept = table.filter(
        (F.col("in_registry") == 1) & (F.col("area_ok") == 1) & (F.col("n_matched") >= rules.min_filings) & (F.col("is_seller") == 1)
    )
    return kept.select(F.col("numero_ruc").alias("ID0")).join(keys.select("ID0", "ID"), "ID0", "inner")


# ---------------------------------------------------------------- stages


def keys_stage(ws: Workspace) -> DataFrame:
    def build():
        reg = typed.registry(ws)
        assert_unique(reg, ["numero_ruc"], "registry")
        return number_taxpayers(reg)

    return ws.stage("taxpayer_keys", build)


def real_obligations_stage(ws: Workspace) -> DataFrame:
    return ws.stage("real_obligations", lambda: reduce_obligations(typed.obligations(ws)))


def funnel_table_stage(ws: Workspace, rules: CohortRules = CohortRules()) -> DataFrame:
    return ws.stage(
        rules.stage("cohort_funnel_table"),
        lambda: taxpayer_funnel_table(typed.vat_returns(ws), real_obligations_stage(ws), typed.registry(ws), ws.raw("invoices"), rules),
    )


def cohort_stage(ws: Workspace, rules: CohortRules = CohortRules()) -> DataFrame:
    return ws.stage(rules.stage("cohort"), lambda: cohort_from_funnel(funnel_table_stage(ws, rules), keys_stage(ws), rules))


def cohort_with_area(ws: Workspace) -> DataFrame:
    """Cohort members with their registry type code."""
    return cohort_stage(ws).join(keys_stage(ws).select("ID", "codigo_opera_area"), "ID")


# ---------------------------------------------------------------- jobs


def ingest_registry_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed registry without personal names, stored as a stage table."""
    ws = Workspace.of(spark, root)

    def build():
        reg = ingest.ingest_registry(ws.raw("registry"))
        assert_unique(reg, ["numero_ruc"], "registry")
        return reg

    return ws.stage("registry_typed", build)


def ingest_obligations_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed obligations; rows failing validation go to a quarantine table."""
    ws = Workspace.of(spark, root)
    raw = ws.raw("obligations")
    good, bad = ingest.ingest_obligations(raw)
    quarantined = ws.stage("obligations_quarantine", lambda: bad)
    n_raw = raw.count()
    return ws.stage("obligations_typed", lambda: good, expected_rows=lambda: n_raw - quarantined.count())


def taxpayer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense anonymous ID per registered taxpayer, in taxpayer-number order."""
    return keys_stage(Workspace.of(spark, root))


def real_obligations(spark: SparkSession, root: str) -> DataFrame:
    """One row per taxpayer period and obligation code, excused periods dropped."""
    return real_obligations_stage(Workspace.of(spark, root))


def select_cohort(spark: SparkSession, root: str, min_filings: int = 12) -> DataFrame:
    """The study cohort (ID0, ID); the funnel of each filter is stored beside it."""
    ws, rules = Workspace.of(spark, root), CohortRules(min_filings=min_filings)
    ws.stage(rules.stage("cohort_funnel"), lambda: funnel_counts(funnel_table_stage(ws, rules), rules))
    return cohort_stage(ws, rules)


def cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows and taxpayers left after each cohort filter."""
    ws = Workspace.of(spark, root)
    return ws.stage("cohort_funnel", lambda: funnel_counts(funnel_table_stage(ws), CohortRules()))


def exclusion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit-excluded taxpayers with their reason, cohort membership and return count."""
    ws = Workspace.of(spark, root)
    excl = typed.exclusions(ws)
    cohort = cohort_stage(ws).select(F.col("ID0").alias("numero_identificacion"), F.lit(1).alias("_in"))
    n_ret = ws.raw("vat_returns").groupBy("numero_identificacion").agg(F.count("*").alias("n_returns"))
    return excl.join(cohort, "numero_identificacion", "left").join(n_ret, "numero_identificacion", "left").select(
        "numero_identificacion",
        "motivo",
        F.coalesce("_in", F.lit(0)).cast("int").alias("in_cohort"),
        F.coalesce("n_returns", F.lit(0)).cast("bigint").alias("n_returns"),
    )


def obligation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Obligation periods recorded more than once, and whether their statuses disagree."""
    ws = Workspace.of(spark, root)
    raw = ws.raw("obligations")
    return duplicate_conflicts(raw, OBLIGATION_KEY, "cumplimiento")


def delay_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 quantiles of the filing delay per fiscal year, over late filings."""
    ws = Workspace.of(spark, root)
    late = real_obligations_stage(ws).filter(
        (F.col("cumplimiento") == FILED) & (F.col("tardio_flag") == 1) & F.col("tiempo_demora").isNotNull()
    )
    ps = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p99": 0.99}
    return quantiles(late, ["anio_fiscal"], "tiempo_demora", ps, method="type2").select(
        "anio_fiscal", F.col("n").cast("bigint"), *ps.keys()
    )


def write_obligations(df: DataFrame, path: str) -> DataFrame:
    return write_table(df, path)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what the key table and the cohort contain; tests compare
# the jobs with them.

TAXPAYER_KEYS_SQL = """
SELECT numero_ruc AS ID0,
       CAST(row_number() OVER (ORDER BY numero_ruc) AS BIGINT) AS ID,
       codigo_opera_area
FROM registry
"""

COHORT_SQL = """
WITH obl AS (
    SELECT numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal, mes_desde, mes_hasta,
           codigo_obligacion_tributaria, cumplimiento
    FROM obligations
    WHERE coalesce(trim(numero_ruc), '') <> '' AND TRY_CAST(trim(anio_fiscal) AS INTEGER) IS NOT NULL
), best AS (
    SELECT *, row_number() OVER (
        PARTITION BY numero_ruc, anio_fiscal, mes_desde, mes_hasta, codigo_obligacion_tributaria
        ORDER BY CASE cumplimiento WHEN 'Justificado' THEN 0 WHEN 'No Omiso' THEN 1 ELSE 2 END) AS rn
    FROM obl
), real AS (
    SELECT DISTINCT numero_ruc, anio_fiscal, mes_desde, mes_hasta
    FROM best WHERE rn = 1 AND cumplimiento <> 'Justificado'
), periods AS (
    SELECT DISTINCT numero_identificacion AS numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal,
           substr(periodo_fiscal_desde, 5, 2) AS mes_desde, substr(periodo_fiscal_hasta, 5, 2) AS mes_hasta
    FROM vat_returns
), matched AS (
    SELECT p.numero_ruc, count(*) AS n
    FROM periods p JOIN real r USING (numero_ruc, anio_fiscal, mes_desde, mes_hasta)
    GROUP BY p.numero_ruc
), sellers AS (
    SELECT DISTINCT ruc_vendedor AS numero_ruc FROM invoices
    WHERE TRY_CAST(trim(anio_emision) AS INTEGER) = 2024
      AND TRY_CAST(trim(cod_ope_tipo_documento_adm) AS INTEGER) IN (1, 4, 5)
), keys AS (
    SELECT numero_ruc AS ID0, row_number() OVER (ORDER BY numero_ruc) AS ID, codigo_opera_area FROM registry
)
SELECT k.ID0, CAST(k.ID AS BIGINT) AS ID
FROM keys k JOIN matched m ON m.numero_ruc = k.ID0 JOIN sellers s ON s.numero_ruc = k.ID0
WHERE m.n >= 12
  AND NOT (starts_with(coalesce(k.codigo_opera_area, ''), '22') OR starts_with(coalesce(k.codigo_opera_area, ''), '23'))
"""

OBLIGATION_CONFLICTS_SQL = """
SELECT numero_ruc, anio_fiscal, mes_desde, mes_hasta, codigo_obligacion_tributaria,
       CAST(count(*) AS BIGINT) AS n_filas,
       CAST(count(DISTINCT cumplimiento) + max(CASE WHEN cumplimiento IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_estados,
       CAST(CASE WHEN count(DISTINCT cumplimiento) + max(CASE WHEN cumplimiento IS NULL THEN 1 ELSE 0 END) > 1 THEN 1 ELSE 0 END AS INTEGER)
           AS conflicto
FROM obligations
GROUP BY numero_ruc, anio_fiscal, mes_desde, mes_hasta, codigo_obligacion_tributaria
HAVING count(*) > 1
"""

EXCLUSION_AUDIT_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
n_ret AS (SELECT numero_identificacion, count(*) AS n FROM vat_returns GROUP BY numero_identificacion)
SELECT e.numero_identificacion, e.motivo,
       CAST(CASE WHEN c.ID0 IS NULL THEN 0 ELSE 1 END AS INTEGER) AS in_cohort,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n_returns
FROM exclusions e
LEFT JOIN cohort c ON c.ID0 = e.numero_identificacion
LEFT JOIN n_ret n ON n.numero_identificacion = e.numero_identificacion
"""


def _sql_date(c: str) -> str:
    return (
        f"CAST(coalesce(try_strptime(substr({c}, 1, 10), '%Y-%m-%d'), "
        f"try_strptime(substr({c}, 1, 10), '%d/%m/%Y')) AS DATE)"
    )


INGEST_REGISTRY_SQL = f"""
SELECT numero_ruc, codigo_opera_area, codigo_opera_clase_contrib, obligado, codigo_opera_tipo_artesano,
       gran_contribuyente, codigo_opera_estado_contrib, codigo_opera_actividad_eco,
       {_sql_date("fecha_inicio_actividades")} AS fecha_inicio_actividades,
       {_sql_date("fecha_inscripcion")} AS fecha_inscripcion,
       {_sql_date("fecha_suspension_def")} AS fecha_suspension_def
FROM registry
"""

# Typed obligation rows that pass validation (blank taxpayer numbers and
# non-integer years are set aside).
TYPED_OBLIGATIONS_SQL = f"""
SELECT numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal, mes_desde, mes_hasta,
       codigo_obligacion_tributaria, cumplimiento,
       CAST(CASE WHEN tardio = 'SI' THEN 1 ELSE 0 END AS INTEGER) AS tardio_flag,
       TRY_CAST(NULLIF(replace(trim(tiempo_demora), ',', '.'), '') AS DOUBLE) AS tiempo_demora,
       {_sql_date("fecha_cumplimiento")} AS fecha_cumplimiento,
       {_sql_date("fechavencimiento")} AS fechavencimiento
FROM obligations
WHERE coalesce(trim(numero_ruc), '') <> '' AND TRY_CAST(trim(anio_fiscal) AS INTEGER) IS NOT NULL
"""

# Real obligations with the kept row fixed: among rows of equal status the
# least (filing date, delay, late mark, due date) wins, as in the job.
REAL_OBLIGATION_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY numero_ruc, anio_fiscal, mes_desde, mes_hasta, codigo_obligacion_tributaria
        ORDER BY CASE cumplimiento WHEN 'Justificado' THEN 0 WHEN 'No Omiso' THEN 1 ELSE 2 END,
                 fecha_cumplimiento ASC NULLS FIRST, tiempo_demora ASC NULLS FIRST,
                 tardio_flag ASC NULLS FIRST, fechavencimiento ASC NULLS FIRST) AS rn
    FROM ({TYPED_OBLIGATIONS_SQL})
) WHERE rn = 1 AND cumplimiento <> 'Justificado'
"""

DELAY_QUANTILES_BY_YEAR_SQL = f"""
WITH late AS (
    SELECT anio_fiscal, tiempo_demora AS x,
           row_number() OVER (PARTITION BY anio_fiscal ORDER BY tiempo_demora) AS i,
           count(*) OVER (PARTITION BY anio_fiscal) AS n
    FROM ({REAL_OBLIGATION_ROWS_SQL})
    WHERE cumplimiento = 'No Omiso' AND tardio_flag = 1 AND tiempo_demora IS NOT NULL
)
SELECT anio_fiscal, CAST(max(n) AS BIGINT) AS n,
""" + ",\n".join(
    f"""       CASE WHEN (max(n) * {pct}) % 100 = 0
            THEN avg(x) FILTER (WHERE i = (n * {pct}) // 100 OR i = least((n * {pct}) // 100 + 1, n))
            ELSE max(x) FILTER (WHERE i = (n * {pct}) // 100 + 1) END AS p{pct}"""
    for pct in (25, 50, 75, 90, 99)
) + """
FROM late GROUP BY anio_fiscal
"""

COHORT_FUNNEL_SQL = f"""
WITH real AS (SELECT DISTINCT numero_ruc, anio_fiscal, mes_desde, mes_hasta FROM ({REAL_OBLIGATION_ROWS_SQL})),
periods AS (
    SELECT DISTINCT numero_identificacion AS numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal,
           substr(periodo_fiscal_desde, 5, 2) AS mes_desde, substr(periodo_fiscal_hasta, 5, 2) AS mes_hasta
    FROM vat_returns
), per AS (
    SELECT p.numero_ruc, count(*) AS n_all, count(r.numero_ruc) AS n_matched
    FROM periods p LEFT JOIN real r
      ON r.numero_ruc = p.numero_ruc AND r.anio_fiscal = p.anio_fiscal AND r.mes_desde = p.mes_desde AND r.mes_hasta = p.mes_hasta
    GROUP BY p.numero_ruc
), t AS (
    SELECT per.*, reg.numero_ruc IS NOT NULL AS in_reg,
           reg.numero_ruc IS NOT NULL AND NOT (starts_with(coalesce(reg.codigo_opera_area, ''), '22')
                                               OR starts_with(coalesce(reg.codigo_opera_area, ''), '23')) AS area_ok,
           per.numero_ruc IN (SELECT ruc_vendedor FROM invoices
                              WHERE TRY_CAST(trim(anio_emision) AS INTEGER) = 2024
                                AND TRY_CAST(trim(cod_ope_tipo_documento_adm) AS INTEGER) IN (1, 4, 5)) AS seller
    FROM per LEFT JOIN registry reg ON reg.numero_ruc = per.numero_ruc
)
SELECT 1 AS etapa, CAST(coalesce(sum(n_all), 0) AS BIGINT) AS n_filas, CAST(count(*) AS BIGINT) AS n_contribuyentes FROM t
UNION ALL SELECT 2, CAST(coalesce(sum(n_matched), 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM t WHERE n_matched > 0
UNION ALL SELECT 3, CAST(coalesce(sum(n_matched), 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM t WHERE n_matched > 0 AND in_reg
UNION ALL SELECT 4, CAST(coalesce(sum(n_matched), 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM t WHERE n_matched > 0 AND in_reg AND area_ok
UNION ALL SELECT 5, CAST(coalesce(sum(n_matched), 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM t
    WHERE n_matched >= 12 AND in_reg AND area_ok
UNION ALL SELECT 6, CAST(coalesce(sum(n_matched), 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM t
    WHERE n_matched >= 12 AND in_reg AND area_ok AND seller
"""
