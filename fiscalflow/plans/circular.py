"""Circular invoicing: two or three taxpayers who invoice each other in a ring, so that money can return to where it started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.plans import invoicing
from fiscalflow.plans.context import Workspace
from fiscalflow.plans.crosschecks import ROUNDING
from fiscalflow.session import stored

RUCS, AMOUNTS = ("ruc_1", "ruc_2", "ruc_3"), ("monto_1", "monto_2", "monto_3")


def net_sales(invoices: DataFrame) -> DataFrame:
    """Net amount sold by ``a`` to ``b``, two different registered taxpayers, where it is above rounding."""
    between = invoices.filter((F.col("tipo_cliente") == "REG") & (F.col("ruc_vendedor") != F.col("ruc")))
    sums = between.groupBy(F.col("ruc_vendedor").alias("a"), F.col("ruc").alias("b")).agg(F.sum("sub_total_12").alias("amount"))
    return sums.filter(F.col("amount") > ROUNDING)


def _turns(*names: str) -> list[Column]:
    """The ring of three (x, y, z) with its amounts, started at each of its members."""
    ids, amounts = names[:3], names[3:]
    return [
        F.struct(*[F.col(part[(i + k) % 3]).alias(out[k]) for part, out in ((ids, RUCS), (amounts, AMOUNTS)) for k in range(3)])
        for i in range(3)
    ]


def rings_of(sales: DataFrame) -> DataFrame:
    """Every ring of two or three once, from its least taxpayer on.

    A ring of three is looked for at its member with the fewest trading
    partners only. That member has few partners with more partners than
    itself, so even a company that trades with everyone adds no large number
    of candidate pairs.
    """
    back = sales.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("amount").alias("returned"))
    twos = sales.join(back, ["a", "b"]).filter("a < b").select(
        F.col("a").alias("ruc_1"), F.col("b").alias("ruc_2"), F.lit(None).cast("string").alias("ruc_3"),
        F.col("amount").alias("monto_1"), F.col("returned").alias("monto_2"), F.lit(None).cast("double").alias("monto_3"),
    )
    partners = sales.select("a").union(sales.select("b")).groupBy("a").agg(F.count("*").alias("n"))
    ranked = sales.join(partners.withColumnRenamed("n", "n_a"), "a").join(partners.select(F.col("a").alias("b"), F.col("n").alias("n_b")), "b")
    first = F.struct("n_a", "a") < F.struct(F.col("n_b").alias("n_a"), F.col("b").alias("a"))
    out = ranked.filter(first).select(F.col("a").alias("x"), F.col("b").alias("y"), F.col("amount").alias("xy"))
    into = ranked.filter(~first).select(F.col("b").alias("x"), F.col("a").alias("z"), F.col("amount").alias("zx"))
    closing = sales.select(F.col("a").alias("y"), F.col("b").alias("z"), F.col("amount").alias("yz"))
    threes = out.join(into, "x").join(closing, ["y", "z"]).select(F.least(*_turns("x", "y", "z", "xy", "yz", "zx")).alias("r")).select("r.*")
    least, greatest = F.least(*AMOUNTS), F.greatest(*AMOUNTS)
    return twos.unionByName(threes).select(*RUCS, *AMOUNTS, least.alias("monto_circular"), (least / greatest).alias("equilibrio"))


def circular_invoicing(spark: SparkSession, root: str) -> DataFrame:
    """Rings of two or three taxpayers who invoice each other, with the amount that can go round."""
    ws = Workspace.of(spark, root)
    return ws.stage("circular_invoicing", lambda: rings_of(stored(net_sales(invoicing.edges_stage(ws)), "net-sales")))


CIRCULAR_INVOICING_SQL = f"""
WITH s AS (
    SELECT ruc_vendedor AS a, ruc AS b, sum(sub_total_12) AS m FROM ({invoicing.INVOICE_EDGES_SQL})
    WHERE ruc <> ruc_vendedor AND ruc IN (SELECT numero_ruc FROM registry) GROUP BY ALL HAVING m > 0.005
), rings AS (
    SELECT p.a AS r1, p.b AS r2, NULL AS r3, p.m AS m1, q.m AS m2, NULL AS m3 FROM s p JOIN s q ON q.a = p.b AND q.b = p.a WHERE p.a < p.b
    UNION ALL
    SELECT p.a, q.a, r.a, p.m, q.m, r.m FROM s p JOIN s q ON q.a = p.b JOIN s r ON r.a = q.b AND r.b = p.a WHERE p.a < q.a AND p.a < r.a
)
SELECT *, least(m1, m2, m3), least(m1, m2, m3) / greatest(m1, m2, m3) FROM rings
"""
