"""Electronic invoices of 2024: seller-buyer edges and both role profiles.

Network measures (shares, concentration) use every party of the network;
the cohort restriction comes last. Rows are summed per (seller, buyer,
credit-note mark) before the registry lookups, so one very large seller adds
one row per buyer, not one per invoice line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import clamp, flag, parse_int
from fiscalflow.operators.relational import assert_unique, hhi, merge_outer
from fiscalflow.plans import typed
from fiscalflow.plans.cohort import COHORT_SQL, cohort_stage
from fiscalflow.plans.context import Workspace

FINAL_CONSUMER = "9999999999999"
INVOICE_YEAR = 2024
DOC_TYPES = (1, 4, 5)
CREDIT_NOTE = 4
AMOUNTS = ("sub_total_12", "sub_total_0", "sub_total_no_objeto_iva", "sub_total_exento_iva",
           "valor_retencion_iva", "valor_retencion_renta", "total_subsidio")


def invoice_edges_of(invoices: DataFrame, registry: DataFrame) -> DataFrame:
    """Invoice totals by (seller, buyer, credit-note mark) with the customer type."""
    doc = parse_int("cod_ope_tipo_documento_adm")
    df = invoices.filter((parse_int("anio_emision") == INVOICE_YEAR) & doc.isin(*DOC_TYPES)).withColumn("es_nc", flag(doc == CREDIT_NOTE))
    edges = df.groupBy("ruc_vendedor", "ruc", "es_nc").agg(
        *[F.sum(a).alias(a) for a in AMOUNTS], F.sum("numero_comprobantes").cast("bigint").alias("numero_comprobantes")
    )
    reg = registry.select("numero_ruc").distinct()
    edges = edges.join(reg.withColumnRenamed("numero_ruc", "ruc_vendedor"), "ruc_vendedor", "left_semi")
    # The final consumer and missing buyers are in no registry; a key per seller keeps their rows out of one task.
    unknown = F.col("ruc").isNull() | (F.col("ruc") == FINAL_CONSUMER)
    edges = edges.withColumn("_buyer", F.when(unknown, F.concat(F.lit("seller "), "ruc_vendedor")).otherwise(F.col("ruc")))
    out = edges.join(reg.select(F.col("numero_ruc").alias("_buyer"), F.lit(1).alias("_reg")), "_buyer", "left")
    tipo = F.when(F.col("ruc") == FINAL_CONSUMER, "CF").when(F.col("_reg").isNotNull(), "REG").otherwise("NOREG")
    return out.select("ruc_vendedor", "ruc", F.col("es_nc").cast("int"), tipo.alias("tipo_cliente"), *AMOUNTS, "numero_comprobantes")


def totals_by_customer_type(edges: DataFrame) -> DataFrame:
    """Seller totals per customer type and credit-note mark."""
    return edges.groupBy("ruc_vendedor", "tipo_cliente", "es_nc").agg(
        *[F.sum(a).alias(a) for a in AMOUNTS], F.sum("numero_comprobantes").alias("numero_comprobantes"), F.count("*").alias("n_clientes")
    )


def seller_profile_of(edges: DataFrame) -> DataFrame:
    """Per seller: taxed and total sales, final-consumer sales, registered buyers, credit notes, HHI."""
    sale = F.col("es_nc") == 0
    total = F.col("sub_total_12") + F.col("sub_total_0")
    g = edges.groupBy("ruc_vendedor").agg(
        F.sum(F.when(sale, F.col("sub_total_12")).otherwise(0.0)).alias("ventas_grav"),
        F.sum(F.when(sale, total).otherwise(0.0)).alias("ventas_tot"),
        F.sum(F.when(sale & (F.col("tipo_cliente") == "CF"), total).otherwise(0.0)).alias("ventas_cf"),
        F.sum(F.when(sale & (F.col("tipo_cliente") == "REG"), total).otherwise(0.0)).alias("ventas_ruc_fe"),
        F.count_distinct(F.when(sale & (F.col("tipo_cliente") == "REG"), F.col("ruc"))).cast("bigint").alias("n_clientes_reg"),
        F.count_distinct(F.when(sale & (F.col("tipo_cliente") == "CF"), F.col("ruc"))).cast("bigint").alias("n_clientes_cf_fe"),
        F.sum(F.when(sale & (F.col("tipo_cliente") == "CF"), F.col("numero_comprobantes")).otherwise(0)).cast("bigint").alias("comprobantes_cf"),
        F.abs(F.sum(F.when(~sale, total).otherwise(0.0))).alias("nc_total"),
        F.max(flag(sale)).alias("_has_sales"),
    )
    h = hhi(edges.filter(sale & (F.col("tipo_cliente") == "REG")), "ruc_vendedor", "ruc", "sub_total_12", empty=None, prefix="_")
    out = g.join(h.select("ruc_vendedor", F.col("_hhi").alias("hhi_clientes_fe")), "ruc_vendedor", "left")

    def ratio(n, d):
        return F.when(F.col(d) > 0, F.try_divide(F.col(n), F.col(d)))

    return out.select(
        "ruc_vendedor", "ventas_grav", "ventas_tot", ratio("ventas_grav", "ventas_tot").alias("prop_gravado_fe"),
        "ventas_cf", ratio("ventas_cf", "ventas_tot").alias("prop_ventas_cf_fe"), "n_clientes_reg",
        "nc_total", ratio("nc_total", "ventas_tot").alias("ratio_nc_fe"), "hhi_clientes_fe",
        "ventas_ruc_fe", "n_clientes_cf_fe", "comprobantes_cf", "_has_sales",
    )


def buyer_profile_of(edges: DataFrame) -> DataFrame:
    """Per registered buyer: purchases, taxed share, suppliers, credit notes received, supplier HHI."""
    e = edges.filter(F.col("tipo_cliente") == "REG")
    sale = F.col("es_nc") == 0
    total = F.col("sub_total_12") + F.col("sub_total_0")
    g = e.groupBy("ruc").agg(
        F.sum(F.when(sale, total).otherwise(0.0)).alias("compras_tot"),
        F.sum(F.when(sale, F.col("sub_total_12")).otherwise(0.0)).alias("_grav"),
        F.count_distinct(F.when(sale, F.col("ruc_vendedor"))).cast("bigint").alias("n_proveedores"),
        F.abs(F.sum(F.when(~sale, total).otherwise(0.0))).alias("nc_recibidas"),
    )
    h = hhi(e.filter(sale), "ruc", "ruc_vendedor", "sub_total_12", empty=None, prefix="_")
    out = g.join(h.select("ruc", F.col("_hhi").alias("hhi_proveedores_fe")), "ruc", "left")
    pos = F.col("compras_tot") > 0
    return out.select(
        "ruc", "compras_tot", F.when(pos, F.try_divide(F.col("_grav"), F.col("compras_tot"))).alias("prop_compras_grav_fe"), "n_proveedores",
        "nc_recibidas", F.when(pos, F.try_divide(F.col("nc_recibidas"), F.col("compras_tot"))).alias("ratio_nc_recibidas_fe"), "hhi_proveedores_fe",
    )


SHARES = ("prop_gravado_fe", "ratio_nc_fe", "prop_ventas_cf_fe", "hhi_clientes_fe", "prop_compras_grav_fe",
          "ratio_nc_recibidas_fe", "hhi_proveedores_fe")


def invoicing_profile_of(seller: DataFrame, buyer: DataFrame, cohort: DataFrame) -> DataFrame:
    """Both roles joined on the number, shares clamped, role coded, then restricted to the cohort."""
    s = seller.withColumnRenamed("ruc_vendedor", "numero")
    b = buyer.withColumnRenamed("ruc", "numero")
    j = merge_outer(s, b, ["numero"], indicator="_m")
    j = j.join(cohort.select(F.col("ID0").alias("numero"), "ID"), "numero", "inner")
    role = (
        F.when((F.col("_m") != 2) & (F.col("_has_sales") == 0), 4)
        .when(F.col("_m") == 1, 1).when(F.col("_m") == 2, 2).otherwise(3)
    )
    return j.select(
        "ID", role.cast("int").alias("rol_fe"), *[clamp(c, 0.0, 1.0).alias(c) for c in SHARES],
        F.col("ventas_tot").alias("tot_facturado_fe"), F.col("ventas_cf").alias("ventas_cf_fe"), "ventas_ruc_fe",
        F.col("n_clientes_reg").alias("n_clientes_ruc_fe"), "n_clientes_cf_fe",
        F.col("compras_tot").alias("tot_compras_fe"), F.col("n_proveedores").alias("n_proveedores_fe"),
        flag(F.col("_m") != 2).alias("flg_emisor_fe"), flag(F.col("_m") != 1).alias("flg_cliente_ruc_fe"),
    )


# ---------------------------------------------------------------- stages and jobs


def edges_stage(ws: Workspace) -> DataFrame:
    def build():
        edges = invoice_edges_of(typed.invoices(ws), typed.registry(ws))
        return edges

    df = ws.stage("invoice_edges", build)
    ws.stage("invoice_totals_by_customer_type", lambda: totals_by_customer_type(df))
    return df


def seller_stage(ws: Workspace) -> DataFrame:
    return ws.stage("seller_profile_full", lambda: seller_profile_of(edges_stage(ws)))


def buyer_stage(ws: Workspace) -> DataFrame:
    return ws.stage("buyer_profile", lambda: buyer_profile_of(edges_stage(ws)))


def profile_full_stage(ws: Workspace) -> DataFrame:
    def build():
        return invoicing_profile_of(seller_stage(ws), buyer_stage(ws), cohort_stage(ws))

    return ws.stage("invoicing_profile_full", build, check=lambda df: assert_unique(df, ["ID"], "invoicing profile"))


def invoice_edges(spark: SparkSession, root: str) -> DataFrame:
    """Seller-buyer invoice edges of 2024 with the customer type."""
    return edges_stage(Workspace.of(spark, root))


def seller_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales profile of every registered seller."""
    cols = ["ruc_vendedor", "ventas_grav", "ventas_tot", "prop_gravado_fe", "ventas_cf", "prop_ventas_cf_fe",
            "n_clientes_reg", "nc_total", "ratio_nc_fe", "hhi_clientes_fe"]
    return seller_stage(Workspace.of(spark, root)).select(*cols)


def buyer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Purchase profile of every registered buyer."""
    return buyer_stage(Workspace.of(spark, root))


def invoicing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Both invoicing roles of each cohort member."""
    return profile_full_stage(Workspace.of(spark, root)).select("ID", "rol_fe", *SHARES)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the raw tables (registered as views under their own
# names) stating what the edge table and the seller profile return; tests
# compare the jobs with them.

INVOICE_EDGES_SQL = """
WITH inv AS (
    SELECT ruc_vendedor, ruc,
           CASE WHEN TRY_CAST(trim(cod_ope_tipo_documento_adm) AS INTEGER) = 4 THEN 1 ELSE 0 END AS es_nc,
           coalesce(TRY_CAST(NULLIF(trim(sub_total_12), '') AS DOUBLE), 0) AS sub_total_12,
           coalesce(TRY_CAST(NULLIF(trim(sub_total_0), '') AS DOUBLE), 0) AS sub_total_0,
           coalesce(TRY_CAST(NULLIF(trim(sub_total_no_objeto_iva), '') AS DOUBLE), 0) AS sub_total_no_objeto_iva,
           coalesce(TRY_CAST(NULLIF(trim(sub_total_exento_iva), '') AS DOUBLE), 0) AS sub_total_exento_iva,
           coalesce(TRY_CAST(NULLIF(trim(valor_retencion_iva), '') AS DOUBLE), 0) AS valor_retencion_iva,
           coalesce(TRY_CAST(NULLIF(trim(valor_retencion_renta), '') AS DOUBLE), 0) AS valor_retencion_renta,
           coalesce(TRY_CAST(NULLIF(trim(total_subsidio), '') AS DOUBLE), 0) AS total_subsidio,
           coalesce(TRY_CAST(NULLIF(trim(numero_comprobantes), '') AS DOUBLE), 0) AS numero_comprobantes
    FROM invoices
    WHERE TRY_CAST(trim(anio_emision) AS INTEGER) = 2024
      AND TRY_CAST(trim(cod_ope_tipo_documento_adm) AS INTEGER) IN (1, 4, 5)
      AND ruc_vendedor IN (SELECT numero_ruc FROM registry)
)
SELECT ruc_vendedor, ruc, CAST(es_nc AS INTEGER) AS es_nc,
       CASE WHEN ruc = '9999999999999' THEN 'CF' WHEN ruc IN (SELECT numero_ruc FROM registry) THEN 'REG' ELSE 'NOREG' END AS tipo_cliente,
       sum(sub_total_12) AS sub_total_12, sum(sub_total_0) AS sub_total_0,
       sum(sub_total_no_objeto_iva) AS sub_total_no_objeto_iva, sum(sub_total_exento_iva) AS sub_total_exento_iva,
       sum(valor_retencion_iva) AS valor_retencion_iva, sum(valor_retencion_renta) AS valor_retencion_renta,
       sum(total_subsidio) AS total_subsidio, CAST(sum(numero_comprobantes) AS BIGINT) AS numero_comprobantes
FROM inv GROUP BY ruc_vendedor, ruc, es_nc
"""

SELLER_PROFILE_SQL = f"""
WITH e AS ({INVOICE_EDGES_SQL}),
g AS (
    SELECT ruc_vendedor,
           coalesce(sum(sub_total_12) FILTER (WHERE es_nc = 0), 0) AS ventas_grav,
           coalesce(sum(sub_total_12 + sub_total_0) FILTER (WHERE es_nc = 0), 0) AS ventas_tot,
           coalesce(sum(sub_total_12 + sub_total_0) FILTER (WHERE es_nc = 0 AND tipo_cliente = 'CF'), 0) AS ventas_cf,
           count(DISTINCT ruc) FILTER (WHERE es_nc = 0 AND tipo_cliente = 'REG') AS n_clientes_reg,
           abs(coalesce(sum(sub_total_12 + sub_total_0) FILTER (WHERE es_nc = 1), 0)) AS nc_total
    FROM e GROUP BY ruc_vendedor
), per_buyer AS (
    SELECT ruc_vendedor, ruc, sum(sub_total_12) AS x FROM e WHERE es_nc = 0 AND tipo_cliente = 'REG' GROUP BY ruc_vendedor, ruc
), h AS (
    SELECT ruc_vendedor, CASE WHEN sum(x) > 0 THEN sum(x * x) / (sum(x) * sum(x)) END AS hhi FROM per_buyer GROUP BY ruc_vendedor
)
SELECT g.ruc_vendedor, ventas_grav, ventas_tot,
       CASE WHEN ventas_tot > 0 THEN ventas_grav / ventas_tot END AS prop_gravado_fe,
       ventas_cf, CASE WHEN ventas_tot > 0 THEN ventas_cf / ventas_tot END AS prop_ventas_cf_fe,
       CAST(n_clientes_reg AS BIGINT) AS n_clientes_reg, nc_total,
       CASE WHEN ventas_tot > 0 THEN nc_total / ventas_tot END AS ratio_nc_fe,
       h.hhi AS hhi_clientes_fe
FROM g LEFT JOIN h ON h.ruc_vendedor = g.ruc_vendedor
"""

BUYER_PROFILE_SQL = f"""
WITH e AS ({INVOICE_EDGES_SQL}),
r AS (SELECT * FROM e WHERE tipo_cliente = 'REG'),
g AS (
    SELECT ruc,
           coalesce(sum(sub_total_12 + sub_total_0) FILTER (WHERE es_nc = 0), 0) AS compras_tot,
           coalesce(sum(sub_total_12) FILTER (WHERE es_nc = 0), 0) AS compras_grav,
           count(DISTINCT ruc_vendedor) FILTER (WHERE es_nc = 0) AS n_proveedores,
           abs(coalesce(sum(sub_total_12 + sub_total_0) FILTER (WHERE es_nc = 1), 0)) AS nc_recibidas
    FROM r GROUP BY ruc
), per_seller AS (
    SELECT ruc, ruc_vendedor, sum(sub_total_12) AS x FROM r WHERE es_nc = 0 GROUP BY ruc, ruc_vendedor
), h AS (
    SELECT ruc, CASE WHEN sum(x) > 0 THEN sum(x * x) / (sum(x) * sum(x)) END AS hhi FROM per_seller GROUP BY ruc
)
SELECT g.ruc, compras_tot, CASE WHEN compras_tot > 0 THEN compras_grav / compras_tot END AS prop_compras_grav_fe,
       CAST(n_proveedores AS BIGINT) AS n_proveedores, nc_recibidas,
       CASE WHEN compras_tot > 0 THEN nc_recibidas / compras_tot END AS ratio_nc_recibidas_fe,
       h.hhi AS hhi_proveedores_fe
FROM g LEFT JOIN h ON h.ruc = g.ruc
"""


def _clamp01_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} < 0 THEN 0.0 WHEN {c} > 1 THEN 1.0 ELSE {c} END"


INVOICING_PROFILE_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
e AS ({INVOICE_EDGES_SQL}),
s AS (SELECT * FROM ({SELLER_PROFILE_SQL})),
sales AS (SELECT ruc_vendedor, max(CASE WHEN es_nc = 0 THEN 1 ELSE 0 END) AS has_sales FROM e GROUP BY ruc_vendedor),
b AS (SELECT * FROM ({BUYER_PROFILE_SQL})),
j AS (
    SELECT coalesce(s.ruc_vendedor, b.ruc) AS numero, s.ruc_vendedor IS NOT NULL AS as_seller, b.ruc IS NOT NULL AS as_buyer,
           s.prop_gravado_fe, s.ratio_nc_fe, s.prop_ventas_cf_fe, s.hhi_clientes_fe,
           b.prop_compras_grav_fe, b.ratio_nc_recibidas_fe, b.hhi_proveedores_fe
    FROM s FULL OUTER JOIN b ON b.ruc = s.ruc_vendedor
)
SELECT c.ID,
       CAST(CASE WHEN j.as_seller AND sales.has_sales = 0 THEN 4
                 WHEN j.as_seller AND NOT j.as_buyer THEN 1
                 WHEN NOT j.as_seller THEN 2 ELSE 3 END AS INTEGER) AS rol_fe,
       {_clamp01_sql("j.prop_gravado_fe")} AS prop_gravado_fe,
       {_clamp01_sql("j.ratio_nc_fe")} AS ratio_nc_fe,
       {_clamp01_sql("j.prop_ventas_cf_fe")} AS prop_ventas_cf_fe,
       {_clamp01_sql("j.hhi_clientes_fe")} AS hhi_clientes_fe,
       {_clamp01_sql("j.prop_compras_grav_fe")} AS prop_compras_grav_fe,
       {_clamp01_sql("j.ratio_nc_recibidas_fe")} AS ratio_nc_recibidas_fe,
       {_clamp01_sql("j.hhi_proveedores_fe")} AS hhi_proveedores_fe
FROM j JOIN cohort c ON c.ID0 = j.numero
LEFT JOIN sales ON sales.ruc_vendedor = j.numero
"""
