"""What the cohort's members are like, for readers of the clusters, and which ratios can be computed for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import code_prefix, parse_date, years_between
from fiscalflow.operators.relational import restrict_to
from fiscalflow.plans import invoicing, typed, vat, withholding
from fiscalflow.plans.cohort import COHORT_SQL, REAL_OBLIGATION_ROWS_SQL, cohort_stage, real_obligations_stage
from fiscalflow.plans.compliance import FILED, NOT_FILED
from fiscalflow.plans.context import Workspace
from fiscalflow.plans.registry import _sql_date

CUTOFF, EARLIEST, RECENT_YEAR = "2025-12-31", "1970-01-01", 2023
COUNTS = (
    "n_periodos_recientes", "n_omisos_recientes", "n_no_omisos_recientes", "n_tardios_recientes",
    "n_lin_iva_agr", "n_lin_renta_agr", "n_lin_iva_ard", "n_lin_renta_ard",
)


def head_offices(establishments: DataFrame) -> DataFrame:
    """Region, province and age of each member's head office; of several, the one with the least number."""
    main = establishments.filter(F.col("tipo_establecimiento") == "MAT").groupBy("ID").agg(
        F.min(F.struct("numero_establecimiento", "ubicacion_geografica", "fecha_inicio_actividades")).alias("m")
    )
    place = F.when(F.trim("m.ubicacion_geografica") != "", F.col("m.ubicacion_geografica"))
    start = parse_date("m.fecha_inicio_actividades")
    cutoff = F.lit(CUTOFF).cast("date")
    return main.select(
        "ID", code_prefix(place, 1).alias("region_matriz"), code_prefix(place, 3).alias("prov_matriz"),
        F.when(start.between(F.lit(EARLIEST).cast("date"), cutoff), years_between(start, cutoff)).alias("antig_matriz"),
    )


def recent_filings(obligations: DataFrame) -> DataFrame:
    """Each member's periods since RECENT_YEAR: all, not filed, filed, and filed late."""
    filed = F.col("cumplimiento") == FILED
    return obligations.filter(F.col("anio_fiscal") >= RECENT_YEAR).groupBy("ID").agg(
        F.count("*").alias("n_periodos_recientes"),
        F.count_if(F.col("cumplimiento") == NOT_FILED).alias("n_omisos_recientes"),
        F.count_if(filed).alias("n_no_omisos_recientes"),
        F.count_if(filed & (F.col("tardio_flag") == 1)).alias("n_tardios_recientes"),
    )


def withholding_lines(edges: DataFrame, party: str, suffix: str) -> DataFrame:
    """Summed withholding lines of VAT and of income tax per taxpayer in the role ``party``."""
    vat_line = F.col("tarifa_iva").isNotNull()
    return edges.groupBy(F.col(party).alias("ID0")).agg(F.count_if(vat_line).alias(f"n_lin_iva_{suffix}"), F.count_if(~vat_line).alias(f"n_lin_renta_{suffix}"))


def member_description_of(cohort: DataFrame, establishments: DataFrame, obligations: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per cohort member; ``establishments`` and ``obligations`` carry the member's ID."""
    out = cohort.select("ID0", "ID").join(head_offices(establishments), "ID", "left").join(recent_filings(obligations), "ID", "left")
    for party, suffix in (("informante", "agr"), ("informado", "ard")):
        out = out.join(withholding_lines(edges, party, suffix), "ID0", "left")
    return out.select("ID", "region_matriz", "prov_matriz", "antig_matriz", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])


def member_description(spark: SparkSession, root: str) -> DataFrame:
    """Head-office place and age, recent filing counts and withholding line counts of every cohort member."""
    ws = Workspace.of(spark, root)
    cohort = cohort_stage(ws)
    mine = [restrict_to(t, cohort, "numero_ruc") for t in (typed.establishments(ws), real_obligations_stage(ws))]
    return member_description_of(cohort, *mine, withholding.edges_stage(ws))


def denominator_coverage_of(cohort: DataFrame, returns: DataFrame, edges: DataFrame, withheld: DataFrame) -> DataFrame:
    """Per comparison of two sources, the members that have what it divides by.

    ``returns`` holds VAT measures with the mark of the activity window,
    ``edges`` invoices by seller and buyer, ``withheld`` the withholding roles.
    """
    totals = {"pagos": "agr_iva_total_pagar", "ventas": "agr_v_grav_brt", "compras": "agr_c_grav_cdc_nta", "retenciones": "agr_ret_recibidas"}
    active = returns.groupBy("ID").agg(F.max("dentro_ventana").alias("active"), *[F.sum(c).alias(name) for name, c in totals.items()])
    issued = edges.filter(F.col("es_nc") == 0)
    sellers, buyers = (issued.select(F.col(c).alias("ID0"), F.lit(True).alias(name)).distinct() for c, name in (("ruc_vendedor", "sells"), ("ruc", "buys")))
    members = cohort.select("ID0", "ID").join(active.filter("active = 1"), "ID", "left").join(sellers, "ID0", "left").join(buyers, "ID0", "left")
    members = members.join(withheld.select("ID", "es_retenido"), "ID", "left")
    also = {"pagos": F.lit(True), "ventas": F.col("sells"), "compras": F.col("buys"), "retenciones": F.col("es_retenido") == 1}
    counts = members.agg(F.count("*").alias("_all"), *[F.count_if((F.col(name) > 0) & also[name]).alias(name) for name in totals])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("cruce"), F.col(name).alias("n")) for name in totals]))
    return counts.select("_all", rows.alias("r")).select("r.cruce", "r.n", F.try_divide(F.col("r.n") * 100.0, F.col("_all")).alias("pct"))


def denominator_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members for whom each ratio between two sources can be computed at all."""
    ws = Workspace.of(spark, root)
    return denominator_coverage_of(cohort_stage(ws), vat.windowed_stage(ws), invoicing.edges_stage(ws), withholding.profile_full_stage(ws))


MEMBER_DESCRIPTION_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
head AS (
    SELECT numero_ruc, NULLIF(trim(ubicacion_geografica), '') IS NOT NULL AS placed, ubicacion_geografica AS place,
           {_sql_date('fecha_inicio_actividades')} AS start
    FROM establishments WHERE tipo_establecimiento = 'MAT'
    QUALIFY row_number() OVER (PARTITION BY numero_ruc ORDER BY numero_establecimiento) = 1
), filed AS (
    SELECT numero_ruc, count(*) AS periods, count(*) FILTER (WHERE cumplimiento = 'Si Omiso') AS missed,
           count(*) FILTER (WHERE cumplimiento = 'No Omiso') AS done,
           count(*) FILTER (WHERE cumplimiento = 'No Omiso' AND tardio_flag = 1) AS late
    FROM ({REAL_OBLIGATION_ROWS_SQL}) WHERE anio_fiscal >= 2023 GROUP BY numero_ruc
), edges AS ({withholding.WITHHOLDING_EDGES_SQL}),
agent AS (SELECT informante, count(tarifa_iva) AS vat, count(*) - count(tarifa_iva) AS income FROM edges GROUP BY informante),
party AS (SELECT informado, count(tarifa_iva) AS vat, count(*) - count(tarifa_iva) AS income FROM edges GROUP BY informado)
SELECT c.ID, CASE WHEN placed THEN left(place, 1) END, CASE WHEN placed THEN left(place, 3) END,
       CASE WHEN start BETWEEN DATE '1970-01-01' AND DATE '2025-12-31' THEN date_diff('day', start, DATE '2025-12-31') / 365.25 END,
       coalesce(periods, 0), coalesce(missed, 0), coalesce(done, 0), coalesce(late, 0),
       coalesce(agent.vat, 0), coalesce(agent.income, 0), coalesce(party.vat, 0), coalesce(party.income, 0)
FROM cohort c LEFT JOIN head ON head.numero_ruc = c.ID0 LEFT JOIN filed ON filed.numero_ruc = c.ID0
LEFT JOIN agent ON informante = c.ID0 LEFT JOIN party ON informado = c.ID0
"""

DENOMINATOR_COVERAGE_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
edges AS ({invoicing.INVOICE_EDGES_SQL}),
totals AS (
    SELECT ID, sum(agr_iva_total_pagar) AS pay, sum(agr_v_grav_brt) AS sales, sum(agr_c_grav_cdc_nta) AS purchases, sum(agr_ret_recibidas) AS withheld
    FROM ({vat.VAT_MEASURES_SQL}) WHERE ID IN (SELECT ID FROM ({vat.VAT_ANNUAL_PANEL_SQL})) GROUP BY ID
), marks AS (
    SELECT pay > 0 AS pagos, sales > 0 AND c.ID0 IN (SELECT ruc_vendedor FROM edges WHERE es_nc = 0) AS ventas,
           purchases > 0 AND c.ID0 IN (SELECT ruc FROM edges WHERE es_nc = 0 AND ruc IS NOT NULL) AS compras,
           withheld > 0 AND w.es_retenido = 1 AS retenciones
    FROM cohort c LEFT JOIN totals USING (ID) LEFT JOIN ({withholding.WITHHOLDING_PROFILE_SQL}) w USING (ID)
)
""" + "\nUNION ALL\n".join(f"SELECT '{c}' AS cruce, count(*) FILTER (WHERE {c}) AS n, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c}) * 100.0 / count(*) END AS pct FROM marks" for c in ("pagos", "ventas", "compras", "retenciones"))
