"""The integrated table: one row per cohort member with every source profile.

Each source profile is a stage table keyed by ``ID``. They are left-joined
onto the cohort, each with a presence flag. A member with no active VAT
profile gets zeros for the VAT features (no activity); a member with no
income return gets zeros for its income counts and flags while its income
ratios stay null (unknown, imputed later). The stage writer stores the result,
and a stopped run resumes from the stages already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.operators.quality import check_contract
from fiscalflow.operators.relational import assert_unique
from fiscalflow.plans import compliance, income, invoicing, payments, registry, vat, withholding
from fiscalflow.plans.cohort import cohort_stage
from fiscalflow.plans.context import Workspace
from fiscalflow.plans.features import MISSING_TOGETHER, VAT_FEATURES
from fiscalflow.plans.quality import missingness_by_group

# Income-profile counts and flags that are 0 for a member without returns.
INCOME_ZERO_COLUMNS = (
    "n_anios_perdida_trib", "n_anios_perdida_cont", "n_anios_saldo_pagar", "flag_patrimonio_neg_alguno",
    "outlier_costos", "n_decl_renta", "anios_cubiertos", "flag_irc_saldo_pagar", "flag_obligado_sin_balance",
)

# (presence flag, stage builder) per source, in join order.
SOURCES = (
    ("tiene_ruc", registry.registry_full_stage),
    ("tiene_iva", vat.active_profile_stage),
    ("tiene_renta", income.profile_stage),
    ("tiene_cumplimiento", compliance.compliance_stage),
    ("tiene_recaudacion", payments.profile_stage),
    ("tiene_retenciones", withholding.profile_full_stage),
    ("tiene_fe", invoicing.profile_full_stage),
)


def integrate(cohort: DataFrame, profiles: list[tuple[str, DataFrame]]) -> DataFrame:
    """Left-join ``profiles`` (flag name, profile keyed by ID) onto the cohort with presence flags.

    Columns already taken by an earlier profile are not repeated.
    """
    out = cohort.select("ID0", "ID")
    taken = set(out.columns)
    for flag_name, prof in profiles:
        cols = [c for c in prof.columns if c not in taken]
        taken.update(cols)
        right = prof.select("ID", *cols).withColumn(flag_name, F.lit(1))
        out = out.join(right, "ID", "left").withColumn(flag_name, F.coalesce(F.col(flag_name), F.lit(0)))
    return out


def apply_source_defaults(df: DataFrame) -> DataFrame:
    """Zero the VAT features of members without VAT activity and the income counts of non-filers."""
    no_vat = F.col("tiene_iva") == 0
    no_income = F.col("tiene_renta") == 0
    fills = {}
    for c in VAT_FEATURES:
        if c in df.columns:
            fills[c] = F.when(no_vat, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c))
    for c in INCOME_ZERO_COLUMNS:
        if c in df.columns:
            fills[c] = F.when(no_income, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(fills)


def missing_from(cohort: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Cohort members without a row in each table of ``known``: one row per table with count and percent."""
    members = cohort.select("ID")
    seen = None
    for name, rows in known.items():
        part = rows.select("ID", F.lit(name).alias("fuente")).distinct()
        seen = part if seen is None else seen.unionByName(part)
    counts = seen.join(members, "ID", "left_semi").groupBy("fuente").agg(F.count("*").alias("_seen"))
    size = members.agg(F.count("*").alias("_all"))
    names = cohort.sparkSession.createDataFrame([(name,) for name in known], "fuente string")
    out = names.join(counts, "fuente", "left").crossJoin(F.broadcast(size)).withColumn("n", F.col("_all") - F.coalesce("_seen", F.lit(0)))
    return out.select("fuente", "n", F.try_divide(F.col("n") * 100.0, F.col("_all")).alias("pct"))


def missing_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Cohort members that each source knows nothing about; a profile of mere defaults counts as nothing."""
    ws = Workspace.of(spark, root)
    roles = withholding.profile_full_stage(ws)
    return missing_from(cohort_stage(ws), {
        "registro": registry.registry_full_stage(ws),
        "iva": vat.windowed_stage(ws).filter("dentro_ventana = 1"),
        "renta": income.harmonized_stage(ws),
        "fe": invoicing.profile_full_stage(ws),
        "pagos": payments.staged_stage(ws),
        "cumplimiento": compliance.compliance_stage(ws),
        "retenciones": roles.filter("es_agente = 1 or es_retenido = 1"),
    })


def integrated_stage(ws: Workspace) -> DataFrame:
    """The integrated table, stored once per workspace."""

    def build():
        profiles = [(flag_name, stage(ws)) for flag_name, stage in SOURCES]
        out = apply_source_defaults(integrate(cohort_stage(ws), profiles))
        return out

    return ws.stage("integrated", build, check=lambda df: assert_unique(df, ["ID"], "integrated table"))


def integrate_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The seven source profiles joined onto the cohort, one row per member."""
    return integrated_stage(Workspace.of(spark, root))


def build_integrated_table(spark: SparkSession, root: str) -> DataFrame:
    """Run every source job from the raw tables and return the integrated table.

    Each stage is written once under the workspace's stage folder; after a
    stop, the stages with a finished marker are read back instead of rebuilt.
    The row count must equal the cohort size.
    """
    ws = Workspace.of(spark, root)
    df = integrated_stage(ws)
    check_contract(df, key=["ID"], n_rows=cohort_stage(ws).count(), required=["ID", "ID0"])
    return df


def missing_by_feature_group(spark: SparkSession, root: str) -> DataFrame:
    """How much is missing in each group of features that share a cause, to decide how to fill them."""
    return missingness_by_group(integrated_stage(Workspace.of(spark, root)), MISSING_TOGETHER)
