"""What taxpayers declare for VAT against what invoices, withholding agents and payments show.

Every source is first summed to the key of the comparison (a member, a period
or a pair of taxpayers), so the joins see one small row per key and no
customer or agent with very many lines reaches a single task unsummed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import flag
from fiscalflow.operators.relational import restrict_to
from fiscalflow.plans import invoicing, payments, typed, vat, withholding
from fiscalflow.plans.cohort import COHORT_SQL, REAL_OBLIGATION_ROWS_SQL, cohort_stage, real_obligations_stage
from fiscalflow.plans.compliance import FILED
from fiscalflow.plans.context import Workspace

YEAR = 2024
PERIOD = ("ID", "anio_fiscal", "mes_desde", "mes_hasta")
# Amounts up to half a cent are rounding, not a missing invoice.
ROUNDING = 0.005
# Declared measure that each comparison sets against its outside source.
DECLARED = {
    "ventas": "agr_v_grav_brt",
    "compras": "agr_c_grav_cdc_nta",
    "retenciones": "agr_ret_recibidas",
    "pagos": "agr_iva_total_pagar",
}


def last_received(measure: str) -> Column:
    """Aggregate: the measure in the return received last.

    Undated returns come first, an amended return follows an original of the
    same date, and of returns still tied the greatest value counts.
    """
    amended = F.coalesce(F.col("sustitutiva_original") == "S", F.lit(False))
    return F.max(F.struct(F.col("fecha_recepcion"), amended.alias("amended"), F.col(measure).alias("value")))["value"]


# ---------------------------------------------------------------- account by period


def vat_period_account_of(obligations: DataFrame, returns: DataFrame, paid: DataFrame) -> DataFrame:
    """Per obliged period of a member: whether it was filed, the VAT due, the VAT paid and the balance."""
    periods = obligations.groupBy(*PERIOD).agg(flag(F.bool_or(F.col("cumplimiento") == FILED)).alias("presentado"))
    due = returns.groupBy(*PERIOD).agg(last_received("agr_iva_total_pagar").alias("por_pagar"))
    settled = paid.groupBy(*PERIOD).agg(F.sum("local").alias("pagado"))
    account = periods.join(due, list(PERIOD), "left").join(settled, list(PERIOD), "left").fillna(0.0, ["pagado"])
    return account.withColumn("saldo", F.col("por_pagar") - F.col("pagado"))


def vat_period_account(spark: SparkSession, root: str) -> DataFrame:
    """VAT account of every cohort member by period: filed or not, due, paid and still open."""
    ws = Workspace.of(spark, root)

    def build():
        mine = restrict_to(real_obligations_stage(ws), cohort_stage(ws), "numero_ruc")
        return vat_period_account_of(mine, vat.staged_stage(ws), payments.staged_stage(ws))

    return ws.stage("vat_period_account", build)


# ---------------------------------------------------------------- declared against reported


def declared_vs_reported_of(cohort: DataFrame, returns: DataFrame, edges: DataFrame, withheld: DataFrame, paid: DataFrame) -> DataFrame:
    """Four comparisons per member: the declared total of the year, the outside figure, their difference and ratio."""
    last = returns.filter(F.col("anio_fiscal") == YEAR).groupBy(*PERIOD).agg(*[last_received(m).alias(c) for c, m in DECLARED.items()])
    declared = last.groupBy("ID").agg(*[F.sum(c).alias(f"declared_{c}") for c in DECLARED])
    reported = {
        "ventas": edges.filter("es_nc = 0").groupBy(F.col("ruc_vendedor").alias("ID0")).agg(F.sum("sub_total_12").alias("reported_ventas")),
        "compras": edges.groupBy(F.col("ruc").alias("ID0")).agg(F.sum("sub_total_12").alias("reported_compras")),
        "retenciones": withheld.select(F.col("informado").alias("ID0"), F.col("ret_iva").alias("reported_retenciones")),
        "pagos": paid.filter(F.col("anio_fiscal") == YEAR).groupBy("ID").agg(F.sum("local").alias("reported_pagos")),
    }
    members = cohort.select("ID0", "ID").join(declared, "ID", "left")
    for c, source in reported.items():
        members = members.join(source, "ID" if "ID" in source.columns else "ID0", "left")
    figures = [
        F.struct(F.lit(c).alias("cruce"), *[F.coalesce(F.col(f"{side}_{c}"), F.lit(0.0)).alias(name) for side, name in (("declared", "declarado"), ("reported", "reportado"))])
        for c in DECLARED
    ]
    return members.select("ID", F.explode(F.array(*figures)).alias("f")).select(
        "ID", "f.*",
        (F.col("f.reportado") - F.col("f.declarado")).alias("diferencia"),
        F.when(F.col("f.declarado") > 0, F.col("f.reportado") / F.col("f.declarado")).alias("razon"),
    )


def declared_vs_reported(spark: SparkSession, root: str) -> DataFrame:
    """Sales, purchases, withholdings and payments that each cohort member declared, against what others reported."""
    ws = Workspace.of(spark, root)
    return ws.stage(
        "declared_vs_reported",
        lambda: declared_vs_reported_of(
            cohort_stage(ws), vat.staged_stage(ws), invoicing.edges_stage(ws), withholding.party_stage(ws), payments.staged_stage(ws)
        ),
    )


# ---------------------------------------------------------------- business without a return or an invoice


def unfiled_activity_of(registry: DataFrame, returns: DataFrame, obligations: DataFrame, invoices: DataFrame, withheld: DataFrame) -> DataFrame:
    """Taxpayers without a return of the year whose invoices or customers show taxed sales.

    Both sources may show the same sales, so the VAT is estimated on the larger
    one. A taxpayer listed more than once in the registry gets one row, with its least status.
    """
    known = registry.filter(F.col("numero_ruc").isNotNull()).groupBy("numero_ruc").agg(F.min("codigo_opera_estado_contrib").alias("estado"))
    filed = returns.filter(F.col("anio_fiscal") == YEAR).select(F.col("numero_identificacion").alias("numero_ruc"))
    sales = invoices.filter("es_nc = 0").groupBy(F.col("ruc_vendedor").alias("numero_ruc")).agg(F.sum("sub_total_12").alias("ventas_fe"))
    reported = withheld.filter("tarifa_iva IS NOT NULL").groupBy(F.col("informado").alias("numero_ruc")).agg(
        F.sum("base_imponible").alias("base_retenida"), F.count_distinct("informante").alias("n_agentes")
    )
    due = obligations.filter(F.col("anio_fiscal") == YEAR).groupBy("numero_ruc").agg(F.count("*").alias("n_obligaciones"))
    out = known.join(filed, "numero_ruc", "left_anti")
    for source in (sales, reported, due):
        out = out.join(source, "numero_ruc", "left")
    out = out.fillna(0, ["ventas_fe", "base_retenida", "n_agentes", "n_obligaciones"]).filter("ventas_fe > 0 OR base_retenida > 0")
    vat_due = F.greatest("ventas_fe", "base_retenida") * withholding.VAT_RATE
    return out.select("numero_ruc", "estado", "ventas_fe", "base_retenida", "n_agentes", vat_due.alias("iva_estimado"), "n_obligaciones")


def unfiled_activity(spark: SparkSession, root: str) -> DataFrame:
    """Registered taxpayers who did business in the year but filed no VAT return for it."""
    ws = Workspace.of(spark, root)
    return ws.stage(
        "unfiled_activity",
        lambda: unfiled_activity_of(
            typed.registry(ws), typed.vat_returns(ws), real_obligations_stage(ws), invoicing.edges_stage(ws), withholding.edges_stage(ws)
        ),
    )


def uninvoiced_sales_of(invoices: DataFrame, withheld: DataFrame) -> DataFrame:
    """Pairs of registered taxpayers whose withheld sales exceed the invoiced ones."""
    pair = ["vendedor", "comprador"]
    reported = (
        withheld.filter("tarifa_iva IS NOT NULL AND informado_registrado = 1 AND informado <> informante")
        .groupBy(F.col("informado").alias("vendedor"), F.col("informante").alias("comprador"))
        .agg(F.sum("base_imponible").alias("base_retenida"), F.count_distinct("mes_fiscal").alias("n_meses"))
    )
    invoiced = invoices.groupBy(F.col("ruc_vendedor").alias("vendedor"), F.col("ruc").alias("comprador")).agg(
        F.sum("sub_total_12").alias("facturado"), F.bool_or(F.col("es_nc") == 0).alias("_issued")
    )
    out = reported.join(invoiced, pair, "left").fillna(0.0, ["facturado"]).withColumn("faltante", F.col("base_retenida") - F.col("facturado"))
    missing = F.when(F.col("_issued"), 0).otherwise(1).alias("sin_factura")
    return out.filter(F.col("faltante") > ROUNDING).select(*pair, "base_retenida", "facturado", "faltante", "n_meses", missing)


def uninvoiced_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales on which a customer withheld VAT but which the seller did not invoice in full."""
    ws = Workspace.of(spark, root)
    return ws.stage("uninvoiced_sales", lambda: uninvoiced_sales_of(invoicing.edges_stage(ws), withholding.edges_stage(ws)))


# ---------------------------------------------------------------- SQL statements of the results


def _last_received_sql(measure: str) -> str:
    return f"first({measure} ORDER BY recibida DESC NULLS LAST, sustitutiva DESC, {measure} DESC NULLS LAST)"


VAT_PERIOD_ACCOUNT_SQL = f"""
WITH due AS (
    SELECT ID, anio_fiscal, mes_desde, mes_hasta, {_last_received_sql('agr_iva_total_pagar')} AS por_pagar
    FROM ({vat.VAT_MEASURE_ROWS_SQL}) GROUP BY ALL
), paid AS (SELECT ID, anio_fiscal, mes_desde, mes_hasta, sum(local) AS pagado FROM ({payments.STAGE_PAYMENTS_SQL}) GROUP BY ALL),
periods AS (
    SELECT ID, anio_fiscal, mes_desde, mes_hasta, max(CASE WHEN cumplimiento = 'No Omiso' THEN 1 ELSE 0 END) AS presentado
    FROM ({REAL_OBLIGATION_ROWS_SQL}) JOIN ({COHORT_SQL}) ON ID0 = numero_ruc GROUP BY ALL
)
SELECT ID, anio_fiscal, mes_desde, mes_hasta, presentado, por_pagar, coalesce(pagado, 0), por_pagar - coalesce(pagado, 0)
FROM periods LEFT JOIN due USING (ID, anio_fiscal, mes_desde, mes_hasta) LEFT JOIN paid USING (ID, anio_fiscal, mes_desde, mes_hasta)
"""

DECLARED_VS_REPORTED_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
edges AS ({invoicing.INVOICE_EDGES_SQL}),
last AS (
    SELECT ID, mes_desde, mes_hasta, {", ".join(f"{_last_received_sql(m)} AS {c}" for c, m in DECLARED.items())}
    FROM ({vat.VAT_MEASURE_ROWS_SQL}) WHERE anio_fiscal = {YEAR} GROUP BY ALL
), figures AS (
    SELECT ID, 'ventas' AS cruce, (SELECT sum(ventas) FROM last WHERE last.ID = c.ID) AS d,
           (SELECT sum(sub_total_12) FROM edges WHERE ruc_vendedor = c.ID0 AND es_nc = 0) AS r FROM cohort c
    UNION ALL SELECT ID, 'compras', (SELECT sum(compras) FROM last WHERE last.ID = c.ID),
           (SELECT sum(sub_total_12) FROM edges WHERE ruc = c.ID0) FROM cohort c
    UNION ALL SELECT ID, 'retenciones', (SELECT sum(retenciones) FROM last WHERE last.ID = c.ID),
           (SELECT sum(valor_retenido) FROM ({withholding.WITHHOLDING_EDGES_SQL}) w WHERE informado = c.ID0 AND tarifa_iva IS NOT NULL) FROM cohort c
    UNION ALL SELECT ID, 'pagos', (SELECT sum(pagos) FROM last WHERE last.ID = c.ID),
           (SELECT sum(local) FROM ({payments.STAGE_PAYMENTS_SQL}) p WHERE p.ID = c.ID AND anio_fiscal = {YEAR}) FROM cohort c
)
SELECT ID, cruce, coalesce(d, 0), coalesce(r, 0), coalesce(r, 0) - coalesce(d, 0), CASE WHEN d > 0 THEN coalesce(r, 0) / d END FROM figures
"""

UNFILED_ACTIVITY_SQL = f"""
WITH sales AS (SELECT ruc_vendedor AS numero_ruc, sum(sub_total_12) AS s FROM ({invoicing.INVOICE_EDGES_SQL}) WHERE es_nc = 0 GROUP BY ALL),
held AS (
    SELECT informado AS numero_ruc, sum(base_imponible) AS b, count(DISTINCT informante) AS n
    FROM ({withholding.WITHHOLDING_EDGES_SQL}) WHERE tarifa_iva IS NOT NULL GROUP BY ALL
), due AS (SELECT numero_ruc, count(*) AS o FROM ({REAL_OBLIGATION_ROWS_SQL}) WHERE anio_fiscal = {YEAR} GROUP BY ALL)
SELECT numero_ruc, codigo_opera_estado_contrib, coalesce(s, 0), coalesce(b, 0), coalesce(n, 0),
       0.12 * greatest(coalesce(s, 0), coalesce(b, 0)), coalesce(o, 0)
FROM registry LEFT JOIN sales USING (numero_ruc) LEFT JOIN held USING (numero_ruc) LEFT JOIN due USING (numero_ruc)
WHERE (s > 0 OR b > 0) AND NOT EXISTS (
    SELECT 1 FROM vat_returns v WHERE v.numero_identificacion = registry.numero_ruc AND TRY_CAST(trim(v.anio_fiscal) AS INTEGER) = {YEAR})
"""

UNINVOICED_SALES_SQL = f"""
WITH held AS (
    SELECT informado AS vendedor, informante AS comprador, sum(base_imponible) AS base, count(DISTINCT mes_fiscal) AS months
    FROM ({withholding.WITHHOLDING_EDGES_SQL})
    WHERE tarifa_iva IS NOT NULL AND informado <> informante AND informado IN (SELECT numero_ruc FROM registry) GROUP BY ALL
), sold AS (
    SELECT ruc_vendedor AS vendedor, ruc AS comprador, sum(sub_total_12) AS total, min(es_nc) AS only_notes
    FROM ({invoicing.INVOICE_EDGES_SQL}) GROUP BY ALL
)
SELECT vendedor, comprador, base, coalesce(total, 0), base - coalesce(total, 0), months, coalesce(only_notes, 1)
FROM held LEFT JOIN sold USING (vendedor, comprador) WHERE base - coalesce(total, 0) > 0.005
"""
