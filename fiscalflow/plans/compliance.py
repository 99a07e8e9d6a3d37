"""How often each cohort member fails to file VAT returns or files late."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import band, missing_or_above, safe_ratio
from fiscalflow.operators.relational import quantiles, restrict_to
from fiscalflow.plans.cohort import FILED, NOT_FILED, cohort_stage, real_obligations_stage
from fiscalflow.plans.context import Workspace


@dataclass(frozen=True)
class ComplianceRules:
    recent_from: int = 2023
    severe_days: float = 90.0
    monthly_code: str = "2"
    half_year_code: str = "3"


def compliance_measures(obl: DataFrame, rules: ComplianceRules = ComplianceRules()) -> DataFrame:
    """Per ID: counts, omission and lateness rates, delay mean and type-2 p90, severity, period mix.

    ``obl`` holds real obligations of cohort members with their ID.
    """
    filed = F.col("cumplimiento") == FILED
    late = filed & (F.col("tardio_flag") == 1)
    recent = F.col("anio_fiscal") >= rules.recent_from
    base = obl.groupBy("ID").agg(
        F.count("*").alias("n_obligaciones"),
        F.count_if(F.col("cumplimiento") == NOT_FILED).alias("n_omisos"),
        F.count_if(filed).alias("n_presentadas"),
        F.count_if(late).alias("n_tardias"),
        F.count_if(recent).alias("_n_rec"),
        F.count_if(recent & (F.col("cumplimiento") == NOT_FILED)).alias("_om_rec"),
        F.count_if(recent & filed).alias("_fi_rec"),
        F.count_if(recent & late).alias("_la_rec"),
        F.avg(F.when(late, F.col("tiempo_demora"))).alias("promedio_dias_demora"),
        F.count_if(late & missing_or_above("tiempo_demora", rules.severe_days)).alias("n_severas"),
        F.count_if(F.col("codigo_obligacion_tributaria") == rules.monthly_code).alias("_n_mens"),
        F.max(F.when(F.col("codigo_obligacion_tributaria") == rules.half_year_code, 1).otherwise(0)).alias("semestral"),
    )
    p90 = quantiles(
        obl.filter(late & F.col("tiempo_demora").isNotNull()).select("ID", "tiempo_demora"),
        ["ID"], "tiempo_demora", {"p90_dias_demora": 0.90}, method="type2",
    ).drop("n")
    out = base.join(p90, "ID", "left")
    return out.select(
        "ID",
        F.col("n_obligaciones").cast("bigint"),
        F.col("n_omisos").cast("bigint"),
        F.col("n_presentadas").cast("bigint"),
        F.col("n_tardias").cast("bigint"),
        safe_ratio("n_omisos", "n_obligaciones").alias("tasa_omision"),
        safe_ratio("n_tardias", "n_presentadas").alias("tasa_tardio"),
        safe_ratio("_om_rec", "_n_rec").alias("tasa_omision_reciente"),
        safe_ratio("_la_rec", "_fi_rec").alias("tasa_tardio_reciente"),
        F.col("promedio_dias_demora").cast("double"),
        F.col("p90_dias_demora").cast("double"),
        F.col("n_severas").cast("bigint"),
        safe_ratio("_n_mens", "n_obligaciones").alias("prop_mensual"),
        F.col("semestral").cast("int"),
    )


def compliance_stage(ws: Workspace) -> DataFrame:
    def build():
        obl = restrict_to(real_obligations_stage(ws), cohort_stage(ws), "numero_ruc")
        return compliance_measures(obl)

    return ws.stage("compliance_profile", build)


def rate_bands(profile: DataFrame) -> DataFrame:
    """Members in each band of the omission and the lateness rate, with their percent; a null rate has a null band."""
    bands = F.array(
        F.struct(F.lit("omision").alias("indicador"), band("tasa_omision", [0.10, 0.30, 0.50]).alias("tramo")),
        F.struct(F.lit("tardanza").alias("indicador"), band("tasa_tardio", [0.25, 0.50, 0.75]).alias("tramo")),
    )
    counts = profile.select(F.inline(bands)).groupBy("indicador", "tramo").agg(F.count("*").alias("n"))
    size = profile.agg(F.count("*").alias("_all"))
    return counts.crossJoin(F.broadcast(size)).select("indicador", "tramo", "n", (F.col("n") * 100.0 / F.col("_all")).alias("pct"))


def compliance_bands(spark: SparkSession, root: str) -> DataFrame:
    """How many cohort members fall into each band of non-filing and of late filing."""
    return rate_bands(compliance_stage(Workspace.of(spark, root)))


def compliance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Omission and lateness of each cohort member, overall and recent."""
    return compliance_stage(Workspace.of(spark, root))


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statement over the raw tables (registered as views under their own
# names) stating what the compliance profile returns; tests compare the job
# with it. Among obligation rows of equal status the kept row is the one with
# the least (filing date, delay, late mark, due date), as in the job.

COMPLIANCE_PROFILE_SQL = """
WITH obl AS (
    SELECT numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal, mes_desde, mes_hasta,
           codigo_obligacion_tributaria, cumplimiento,
           CASE WHEN tardio = 'SI' THEN 1 ELSE 0 END AS tardio_flag,
           TRY_CAST(NULLIF(replace(trim(tiempo_demora), ',', '.'), '') AS DOUBLE) AS tiempo_demora,
           CAST(coalesce(try_strptime(substr(fecha_cumplimiento, 1, 10), '%Y-%m-%d'),
                         try_strptime(substr(fecha_cumplimiento, 1, 10), '%d/%m/%Y')) AS DATE) AS fecha_cumplimiento,
           CAST(coalesce(try_strptime(substr(fechavencimiento, 1, 10), '%Y-%m-%d'),
                         try_strptime(substr(fechavencimiento, 1, 10), '%d/%m/%Y')) AS DATE) AS fechavencimiento
    FROM obligations
    WHERE coalesce(trim(numero_ruc), '') <> '' AND TRY_CAST(trim(anio_fiscal) AS INTEGER) IS NOT NULL
), best AS (
    SELECT *, row_number() OVER (
        PARTITION BY numero_ruc, anio_fiscal, mes_desde, mes_hasta, codigo_obligacion_tributaria
        ORDER BY CASE cumplimiento WHEN 'Justificado' THEN 0 WHEN 'No Omiso' THEN 1 ELSE 2 END,
                 fecha_cumplimiento ASC NULLS FIRST, tiempo_demora ASC NULLS FIRST,
                 tardio_flag ASC NULLS FIRST, fechavencimiento ASC NULLS FIRST) AS rn
    FROM obl
), real AS (
    SELECT * FROM best WHERE rn = 1 AND cumplimiento <> 'Justificado'
), periods AS (
    SELECT DISTINCT numero_identificacion AS numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal,
           substr(periodo_fiscal_desde, 5, 2) AS mes_desde, substr(periodo_fiscal_hasta, 5, 2) AS mes_hasta
    FROM vat_returns
), matched AS (
    SELECT p.numero_ruc, count(*) AS n
    FROM periods p JOIN (SELECT DISTINCT numero_ruc, anio_fiscal, mes_desde, mes_hasta FROM real) r
      USING (numero_ruc, anio_fiscal, mes_desde, mes_hasta)
    GROUP BY p.numero_ruc
), sellers AS (
    SELECT DISTINCT ruc_vendedor AS numero_ruc FROM invoices
    WHERE TRY_CAST(trim(anio_emision) AS INTEGER) = 2024
      AND TRY_CAST(trim(cod_ope_tipo_documento_adm) AS INTEGER) IN (1, 4, 5)
), keys AS (
    SELECT numero_ruc AS ID0, row_number() OVER (ORDER BY numero_ruc) AS ID, codigo_opera_area FROM registry
), cohort AS (
    SELECT k.ID0, k.ID
    FROM keys k JOIN matched m ON m.numero_ruc = k.ID0 JOIN sellers s ON s.numero_ruc = k.ID0
    WHERE m.n >= 12
      AND NOT (starts_with(coalesce(k.codigo_opera_area, ''), '22') OR starts_with(coalesce(k.codigo_opera_area, ''), '23'))
), rows AS (
    SELECT c.ID, r.*,
           r.cumplimiento = 'No Omiso' AND r.tardio_flag = 1 AS late,
           r.anio_fiscal >= 2023 AS recent
    FROM real r JOIN cohort c ON c.ID0 = r.numero_ruc
), delays AS (
    SELECT ID, tiempo_demora AS x,
           row_number() OVER (PARTITION BY ID ORDER BY tiempo_demora) AS i,
           count(*) OVER (PARTITION BY ID) AS n
    FROM rows WHERE late AND tiempo_demora IS NOT NULL
), p90 AS (
    SELECT ID,
           CASE WHEN (max(n) * 9) % 10 = 0
                THEN avg(x) FILTER (WHERE i = (n * 9) // 10 OR i = least((n * 9) // 10 + 1, n))
                ELSE max(x) FILTER (WHERE i = (n * 9) // 10 + 1) END AS p90
    FROM delays GROUP BY ID
)
SELECT r.ID AS ID,
       CAST(count(*) AS BIGINT) AS n_obligaciones,
       CAST(count(*) FILTER (WHERE cumplimiento = 'Si Omiso') AS BIGINT) AS n_omisos,
       CAST(count(*) FILTER (WHERE cumplimiento = 'No Omiso') AS BIGINT) AS n_presentadas,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_tardias,
       count(*) FILTER (WHERE cumplimiento = 'Si Omiso') * 1.0 / count(*) AS tasa_omision,
       count(*) FILTER (WHERE late) * 1.0 / NULLIF(count(*) FILTER (WHERE cumplimiento = 'No Omiso'), 0) AS tasa_tardio,
       count(*) FILTER (WHERE recent AND cumplimiento = 'Si Omiso') * 1.0 / NULLIF(count(*) FILTER (WHERE recent), 0) AS tasa_omision_reciente,
       count(*) FILTER (WHERE recent AND late) * 1.0
           / NULLIF(count(*) FILTER (WHERE recent AND cumplimiento = 'No Omiso'), 0) AS tasa_tardio_reciente,
       CAST(avg(tiempo_demora) FILTER (WHERE late) AS DOUBLE) AS promedio_dias_demora,
       CAST(max(p.p90) AS DOUBLE) AS p90_dias_demora,
       CAST(count(*) FILTER (WHERE late AND (tiempo_demora IS NULL OR tiempo_demora > 90)) AS BIGINT) AS n_severas,
       count(*) FILTER (WHERE codigo_obligacion_tributaria = '2') * 1.0 / count(*) AS prop_mensual,
       CAST(max(CASE WHEN codigo_obligacion_tributaria = '3' THEN 1 ELSE 0 END) AS INTEGER) AS semestral
FROM rows r LEFT JOIN p90 p ON p.ID = r.ID
GROUP BY r.ID
"""
