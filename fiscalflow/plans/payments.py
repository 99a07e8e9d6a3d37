"""VAT payments: staging by period and collection month, and a payment profile per member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import flag, safe_ratio
from fiscalflow.operators.quality import histogram
from fiscalflow.operators.relational import keep_obligated, lookup, restrict_to, weighted_mean
from fiscalflow.plans import typed
from fiscalflow.plans.cohort import COHORT_SQL, cohort_stage, real_obligations_stage
from fiscalflow.plans.context import Workspace
from fiscalflow.sources.ingest import PAYMENT_KIND_CREDIT_NOTE

# VAT tax codes of the payment files; 32 and 33 are imports, 26 and 27 may be half-yearly.
VAT_TAX_CODES = ("23", "24", "25", "26", "27", "28", "29", "30", "31", "32", "33", "388", "763")
IMPORT_CODES = ("32", "33")
HALF_YEAR_CODES = ("26", "27")
# Source marks of offsets (compensations) rather than cash.
OFFSET_MARKS = ("N", "E")

STAGE_KEY = ("ID", "impuesto_pk", "anio_fiscal", "mes_desde", "mes_hasta", "anio_recauda", "mes_recauda")


def stage_payments_of(payments: DataFrame, catalogue: DataFrame, cohort: DataFrame, real_obl: DataFrame) -> DataFrame:
    """Cohort VAT payments decoded to fiscal periods and summed by period and collection month.

    Besides the method and origin totals, the local (non-import) amount of
    each method is kept for the profile.
    """
    df = payments.filter(F.col("impuesto_pk").isin(*VAT_TAX_CODES))
    df = restrict_to(df, cohort, "numero_identificacion", attach=("ID",))
    # The catalogue has one row per period and does not grow with the data.
    df = lookup(df, catalogue.withColumnRenamed("dpr_periodo_pk", "periodo_pk"), "periodo_pk", fixed_size=True)
    month = F.when(
        F.col("dpr_mes_pk").isNull() | (F.trim(F.col("dpr_mes_pk")) == ""),
        F.date_format("dpr_fecha_final", "MM"),
    ).otherwise(F.col("dpr_mes_pk"))
    df = df.withColumns({"anio_fiscal": F.col("dpr_anio_pk"), "mes_fiscal": month})
    half = F.col("impuesto_pk").isin(*HALF_YEAR_CODES) & F.col("mes_fiscal").isin("06", "12")
    df = df.withColumns(
        {
            "mes_desde": F.when(half, F.when(F.col("mes_fiscal") == "06", "01").otherwise("07")).otherwise(F.col("mes_fiscal")),
            "mes_hasta": F.col("mes_fiscal"),
        }
    )
    nc = F.col("kind") == PAYMENT_KIND_CREDIT_NOTE
    offset = ~nc & F.coalesce(F.col("mar_fuente").isin(*OFFSET_MARKS), F.lit(False))
    cash = ~nc & ~offset
    imp = F.col("impuesto_pk").isin(*IMPORT_CODES)
    amt = F.coalesce(F.col("amount"), F.lit(0.0))

    def s(cond):
        return F.sum(F.when(cond, amt).otherwise(0.0))

    g = df.groupBy(*STAGE_KEY).agg(
        F.sum(amt).alias("total"),
        F.sum(amt.cast("decimal(28,6)")).alias("_exact"),
        s(cash).alias("efectivo"),
        s(offset).alias("compensa"),
        s(nc).alias("nc"),
        s(imp).alias("importacion"),
        s(~imp).alias("local"),
        s(cash & ~imp).alias("efectivo_local"),
        s(offset & ~imp).alias("compensa_local"),
        s(nc & ~imp).alias("nc_local"),
    )
    # Amounts that cancel leave exactly 0 as decimals, whatever the order of the sum.
    g = g.filter(F.col("_exact") != 0).drop("_exact")
    obl = real_obl.join(cohort.select(F.col("ID0").alias("numero_ruc"), "ID"), "numero_ruc").select("ID", "anio_fiscal", "mes_desde", "mes_hasta")
    return keep_obligated(g, obl, ["ID", "anio_fiscal", "mes_desde", "mes_hasta"])


def check_payment_identity(staged: DataFrame, tol: float = 1e-6) -> None:
    """Raise when import plus local differs from the total on any staged row."""
    bad = staged.filter(F.abs(F.col("importacion") + F.col("local") - F.col("total")) > tol).limit(1).collect()
    if bad:
        raise ValueError(f"import + local != total on staged payment row {bad[0].asDict()}")


def payment_lag(staged: DataFrame) -> DataFrame:
    """Lag in months from the end of the fiscal period to the collection month."""
    return staged.withColumn(
        "rezago_meses",
        (F.col("anio_recauda") * 12 + F.col("mes_recauda")) - (F.col("anio_fiscal") * 12 + F.col("mes_hasta").try_cast("int")),
    )


def payment_profile_of(staged: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort member: method totals and shares, lags, late periods, monthly CV and HHI.

    A period is its year and last month, so a June paid both as a month and as
    a half-year counts once.
    """
    d = payment_lag(staged)
    pos = (F.col("local") > 0) & F.col("rezago_meses").isNotNull()
    d = d.withColumn("_w", F.when(pos, F.col("local")))
    totals = d.groupBy("ID").agg(
        F.sum("local").alias("reca_total_f05"),
        F.sum("efectivo_local").alias("reca_efectivo_f05"),
        F.sum("compensa_local").alias("reca_compensa_f05"),
        F.sum("nc_local").alias("reca_nc_f05"),
        F.sum("importacion").alias("reca_importaciones_f05"),
        F.max("rezago_meses").alias("rezago_max_f05"),
        weighted_mean("rezago_meses", "_w").alias("rezago_medio_f05"),
        F.count_distinct(F.when(F.col("local") > 0, F.struct("anio_fiscal", "mes_hasta"))).alias("n_periodos_pagados_f05"),
        F.count_distinct(F.when(F.col("local") > 0, F.col("anio_fiscal"))).alias("n_anios_pagados_f05"),
    )
    periods = d.filter(pos).groupBy("ID", "anio_fiscal", "mes_hasta").agg(
        F.max(flag(F.col("rezago_meses") > 1)).alias("_late"), F.sum("local").alias("_amt")
    )
    late = periods.groupBy("ID").agg(
        F.sum("_late").alias("n_pagos_tardios_f05"),
        F.sum(F.col("_amt") * F.col("_late")).alias("monto_pagos_tardios_f05"),
    )
    months = d.groupBy("ID", "anio_recauda", "mes_recauda").agg(F.sum("local").alias("_m")).filter(F.col("_m") > 0)
    spread = months.groupBy("ID").agg(
        F.try_divide(F.stddev_samp("_m"), F.avg("_m")).alias("cv_reca_mensual_f05"),
        F.try_divide(F.sum(F.col("_m") * F.col("_m")), F.sum("_m") * F.sum("_m")).alias("hhi_reca_f05"),
    )
    prof = totals.join(late, "ID", "left").join(spread, "ID", "left")
    out = cohort.select("ID").join(prof.withColumn("_paid", F.lit(1)), "ID", "left")
    zero_amounts = ("reca_total_f05", "reca_efectivo_f05", "reca_compensa_f05", "reca_nc_f05", "reca_importaciones_f05",
                    "monto_pagos_tardios_f05")
    zero_counts = ("n_periodos_pagados_f05", "n_anios_pagados_f05", "n_pagos_tardios_f05")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_amounts})
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in zero_counts})
    return out.select(
        "ID", *zero_amounts, *zero_counts, "rezago_max_f05", "rezago_medio_f05", "cv_reca_mensual_f05", "hhi_reca_f05",
        *[safe_ratio(f"reca_{m}_f05", "reca_total_f05").alias(f"prop_{m}_f05") for m in ("efectivo", "compensa", "nc")],
        safe_ratio("n_pagos_tardios_f05", "n_periodos_pagados_f05").alias("prop_pagos_tardios_f05"),
        flag(F.col("reca_compensa_f05") > 0).alias("flag_usa_compensa_f05"),
        flag(F.col("reca_nc_f05") > 0).alias("flag_usa_nc_f05"),
        flag(F.col("_paid").isNull()).alias("flag_sin_recaudacion_f05"),
    )


# ---------------------------------------------------------------- stages and jobs


def staged_stage(ws: Workspace) -> DataFrame:
    def build():
        staged = stage_payments_of(typed.payments(ws), typed.period_catalogue(ws), cohort_stage(ws), real_obligations_stage(ws))
        return staged

    return ws.stage("payments_staged", build, check=check_payment_identity)


def profile_stage(ws: Workspace) -> DataFrame:
    return ws.stage("payment_profile", lambda: payment_profile_of(staged_stage(ws), cohort_stage(ws)))


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment lines of every file in one typed table."""
    ws = Workspace.of(spark, root)
    return ws.stage("payments_typed", lambda: typed.payments(ws))


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cohort VAT payments by period and collection month, split by method and origin."""
    cols = [*STAGE_KEY, "total", "efectivo", "compensa", "nc", "importacion", "local"]
    return staged_stage(Workspace.of(spark, root)).select(*cols)


def payment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payment profile of every cohort member, with defaults for non-payers."""
    return profile_stage(Workspace.of(spark, root))


def payment_lag_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of payment lag (months) over positive staged payments."""
    ws = Workspace.of(spark, root)
    d = payment_lag(staged_stage(ws).filter(F.col("total") > 0))
    return histogram(d, "rezago_meses", bins)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statement over the raw tables (registered as views under their own
# names) stating what the staged payments contain; tests compare the job with it.

STAGE_PAYMENTS_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
obl AS (
    SELECT numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER) AS anio_fiscal, mes_desde, mes_hasta,
           codigo_obligacion_tributaria, cumplimiento,
           row_number() OVER (
               PARTITION BY numero_ruc, TRY_CAST(trim(anio_fiscal) AS INTEGER), mes_desde, mes_hasta, codigo_obligacion_tributaria
               ORDER BY CASE cumplimiento WHEN 'Justificado' THEN 0 WHEN 'No Omiso' THEN 1 ELSE 2 END) AS rn
    FROM obligations
    WHERE coalesce(trim(numero_ruc), '') <> '' AND TRY_CAST(trim(anio_fiscal) AS INTEGER) IS NOT NULL
), real AS (
    SELECT DISTINCT c.ID, o.anio_fiscal, o.mes_desde, o.mes_hasta
    FROM obl o JOIN cohort c ON c.ID0 = o.numero_ruc
    WHERE o.rn = 1 AND o.cumplimiento <> 'Justificado'
), p AS (
    SELECT c.ID, pay.impuesto_pk,
           starts_with(pay.archivo, 'f05_reca_nc_') AS is_nc,
           coalesce(pay.mar_fuente IN ('N', 'E'), false) AS marked,
           coalesce(TRY_CAST(NULLIF(replace(trim(coalesce(pay.recaudado, pay.efectivo)), ',', '.'), '') AS DOUBLE), 0) AS amt,
           TRY_CAST(trim(pay.anio) AS INTEGER) AS anio_recauda, TRY_CAST(trim(pay.mes) AS INTEGER) AS mes_recauda,
           cat.dpr_anio_pk AS anio_fiscal,
           CASE WHEN cat.dpr_mes_pk IS NULL OR trim(cat.dpr_mes_pk) = ''
                THEN strftime(CAST(coalesce(try_strptime(substr(cat.dpr_fecha_final, 1, 10), '%Y-%m-%d'),
                                            try_strptime(substr(cat.dpr_fecha_final, 1, 10), '%d/%m/%Y')) AS DATE), '%m')
                ELSE cat.dpr_mes_pk END AS mes_fiscal
    FROM payments pay
    JOIN cohort c ON c.ID0 = pay.numero_identificacion
    LEFT JOIN period_catalogue cat ON cat.dpr_periodo_pk = TRY_CAST(trim(pay.periodo_pk) AS BIGINT)
    WHERE pay.impuesto_pk IN ('23', '24', '25', '26', '27', '28', '29', '30', '31', '32', '33', '388', '763')
), q AS (
    SELECT *,
           CASE WHEN impuesto_pk IN ('26', '27') AND mes_fiscal IN ('06', '12')
                THEN CASE WHEN mes_fiscal = '06' THEN '01' ELSE '07' END ELSE mes_fiscal END AS mes_desde,
           mes_fiscal AS mes_hasta
    FROM p
), g AS (
    SELECT ID, impuesto_pk, anio_fiscal, mes_desde, mes_hasta, anio_recauda, mes_recauda,
           sum(amt) AS total, sum(CAST(amt AS DECIMAL(28, 6))) AS exact,
           sum(CASE WHEN NOT is_nc AND NOT marked THEN amt ELSE 0 END) AS efectivo,
           sum(CASE WHEN NOT is_nc AND marked THEN amt ELSE 0 END) AS compensa,
           sum(CASE WHEN is_nc THEN amt ELSE 0 END) AS nc,
           sum(CASE WHEN impuesto_pk IN ('32', '33') THEN amt ELSE 0 END) AS importacion,
           sum(CASE WHEN impuesto_pk IN ('32', '33') THEN 0 ELSE amt END) AS local
    FROM q GROUP BY ID, impuesto_pk, anio_fiscal, mes_desde, mes_hasta, anio_recauda, mes_recauda
)
SELECT g.ID, g.impuesto_pk, g.anio_fiscal, g.mes_desde, g.mes_hasta, g.anio_recauda, g.mes_recauda,
       g.total, g.efectivo, g.compensa, g.nc, g.importacion, g.local
FROM g
WHERE g.exact <> 0
  AND EXISTS (SELECT 1 FROM real r WHERE r.ID = g.ID AND r.anio_fiscal = g.anio_fiscal
              AND r.mes_desde = g.mes_desde AND r.mes_hasta = g.mes_hasta)
"""

INGEST_PAYMENTS_SQL = """
SELECT archivo, CASE WHEN starts_with(archivo, 'f05_reca_nc_') THEN 'NC' ELSE 'EF_COM' END AS kind,
       numero_identificacion, impuesto_pk, TRY_CAST(trim(periodo_pk) AS BIGINT) AS periodo_pk,
       TRY_CAST(trim(anio) AS INTEGER) AS anio_recauda, TRY_CAST(trim(mes) AS INTEGER) AS mes_recauda,
       TRY_CAST(NULLIF(replace(trim(coalesce(recaudado, efectivo)), ',', '.'), '') AS DOUBLE) AS amount,
       mar_fuente
FROM payments
"""

PAYMENT_LAG_HISTOGRAM_SQL = f"""
WITH d AS (
    SELECT CAST((anio_recauda * 12 + mes_recauda) - (anio_fiscal * 12 + TRY_CAST(mes_hasta AS INTEGER)) AS DOUBLE) AS x
    FROM ({STAGE_PAYMENTS_SQL}) WHERE total > 0
), v AS (SELECT x FROM d WHERE x IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (
    SELECT CAST(least(CASE WHEN (r.hi - r.lo) / 20 > 0 THEN floor((v.x - r.lo) / ((r.hi - r.lo) / 20)) + 1 ELSE 1 END, 20) AS INTEGER) AS bin
    FROM v, r
), counts AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin, r.lo + (g.bin - 1) * (r.hi - r.lo) / 20 AS lower, r.lo + g.bin * (r.hi - r.lo) / 20 AS upper,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21)) g CROSS JOIN r LEFT JOIN counts ON counts.bin = g.bin
"""
