"""Registry profile of each cohort member: attributes, establishments, activities."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.functions.expr import code_prefix, flag, null_outside, parse_date, years_between
from fiscalflow.operators.relational import assert_unique, modal_value, restrict_to
from fiscalflow.plans import typed
from fiscalflow.plans.cohort import COHORT_SQL, cohort_stage
from fiscalflow.plans.context import Workspace


@dataclass(frozen=True)
class RegistryRules:
    cutoff: dt.date = dt.date(2025, 12, 31)
    earliest: dt.date = dt.date(1970, 1, 1)
    recent_from: dt.date = dt.date(2024, 1, 1)
    min_gap_days: int = -365
    code_length: int = 7
    # Risk sectors by two-digit industry division: construction, trade, lodging and food.
    risk_divisions: tuple = ("41", "42", "43", "45", "46", "47", "55", "56")


def registry_attributes_of(reg: DataFrame, rules: RegistryRules = RegistryRules()) -> DataFrame:
    """Cleaned dates, regime and type flags, status, ages, gap, suspension, section, division."""
    lo, hi = F.lit(rules.earliest), F.lit(rules.cutoff)
    cut = F.lit(rules.cutoff)
    area = F.col("codigo_opera_area")
    eco = F.col("codigo_opera_actividad_eco")
    d = reg.select(
        "ID", "codigo_opera_area", "codigo_opera_clase_contrib", "obligado", "codigo_opera_tipo_artesano",
        "gran_contribuyente", "codigo_opera_estado_contrib", "codigo_opera_actividad_eco",
        *[null_outside(c, lo, hi).alias(c) for c in ("fecha_inicio_actividades", "fecha_inscripcion", "fecha_suspension_def")],
    )
    gap = F.datediff("fecha_inscripcion", "fecha_inicio_actividades")
    blank_eco = eco.isNull() | (F.trim(eco) == "")
    return d.select(
        "ID",
        "fecha_inicio_actividades", "fecha_inscripcion", "fecha_suspension_def",
        flag(F.col("codigo_opera_clase_contrib") == "RMP").alias("flag_rimpe"),
        flag(F.col("codigo_opera_clase_contrib") == "ESP").alias("flag_especial"),
        flag(F.col("obligado") == "S").alias("flag_obligado_contab"),
        flag(F.col("codigo_opera_tipo_artesano").isin("1", "2", "3")).alias("flag_artesano"),
        flag(F.col("gran_contribuyente") == "SI").alias("flag_gran_contrib"),
        F.col("codigo_opera_estado_contrib").alias("estado_ruc"),
        code_prefix(area, 1).alias("tipo_contrib"),
        code_prefix(area, 2).alias("subtipo_contrib"),
        code_prefix(area, 3).alias("grupo_contrib"),
        flag(code_prefix(area, 1) == "1").alias("flag_persona_natural"),
        flag(code_prefix(area, 1) == "2").alias("flag_sociedad"),
        flag(code_prefix(area, 2) == "21").alias("flag_sector_privado"),
        flag(code_prefix(area, 2) == "24").alias("flag_popular_solidario"),
        flag(code_prefix(area, 3) == "211").alias("flag_bajo_supercia"),
        flag(code_prefix(area, 3) == "215").alias("flag_sin_fines_lucro"),
        years_between("fecha_inicio_actividades", cut).alias("antig_actividad"),
        years_between("fecha_inscripcion", cut).alias("antig_inscripcion"),
        F.when(gap >= rules.min_gap_days, gap).cast("double").alias("gap_inicio_inscr"),
        flag(F.col("fecha_suspension_def").isNotNull()).alias("flag_suspendido_def"),
        years_between("fecha_suspension_def", cut).alias("anios_desde_suspension"),
        F.when(blank_eco, F.lit(None)).otherwise(F.substring(eco, 1, 1)).alias("ciiu_seccion_ruc"),
        F.when(blank_eco, F.lit(None)).otherwise(F.substring(eco, 2, 2)).alias("ciiu_2dig_ruc"),
    )


def establishment_measures(est: DataFrame, rules: RegistryRules = RegistryRules()) -> DataFrame:
    """Per ID: counts by state and type, recent openings and closures, closure rate, spread."""
    start = parse_date("fecha_inicio_actividades")
    close = parse_date("fecha_cierre")
    since = F.lit(rules.recent_from)
    place = F.coalesce(F.col("ubicacion_geografica"), F.lit(""))
    g = est.groupBy("ID").agg(
        F.count("*").alias("n_establ_total"),
        F.count_if(F.col("estado_establecimiento") == "ABI").alias("n_abiertos"),
        F.count_if(F.col("estado_establecimiento") == "CER").alias("n_cerrados"),
        F.count_if(F.col("tipo_establecimiento") == "LOC").alias("n_locales"),
        F.count_if(start >= since).alias("n_aperturas_24m"),
        F.count_if(close >= since).alias("n_cierres_24m"),
        F.count_distinct(F.substring(place, 1, 1)).alias("n_regiones"),
        F.count_distinct(F.substring(place, 1, 3)).alias("n_provincias"),
        F.count_distinct(F.substring(place, 1, 5)).alias("n_cantones"),
        F.count_distinct(F.substring(place, 1, 7)).alias("n_parroquias"),
        F.max(flag(F.col("tipo_establecimiento") == "MAT")).alias("tiene_matriz"),
    )
    counts = ["n_establ_total", "n_abiertos", "n_cerrados", "n_locales", "n_aperturas_24m", "n_cierres_24m"]
    return g.select(
        "ID",
        *[F.col(c).cast("bigint") for c in counts],
        (F.col("n_aperturas_24m") - F.col("n_cierres_24m")).cast("bigint").alias("saldo_neto_24m"),
        F.try_divide(F.col("n_cerrados"), F.col("n_establ_total")).alias("tasa_cierre_establ"),
        *[F.col(c).cast("bigint") for c in ("n_regiones", "n_provincias", "n_cantones", "n_parroquias")],
        F.col("tiene_matriz").cast("int"),
    )


def activity_measures(act: DataFrame, rules: RegistryRules = RegistryRules()) -> DataFrame:
    """Per ID: distinct activities and sections, busiest establishment, modal section."""
    code = F.coalesce(F.substring("actividad_economica", 1, rules.code_length), F.lit(""))
    pairs = act.select("ID", "establecimiento", code.alias("code")).distinct()
    per_est = pairs.groupBy("ID", "establecimiento").agg(F.count("*").alias("_n"))
    base = pairs.groupBy("ID").agg(
        F.count_distinct("code").alias("n_actividades_unicas_ruc"),
        F.count_distinct(F.substring("code", 1, 1)).alias("n_secciones_ciiu"),
    )
    busiest = per_est.groupBy("ID").agg(F.max("_n").alias("max_actividades_establ"))
    sections = pairs.filter(F.col("code") != "").withColumn("section", F.substring("code", 1, 1))
    modal = modal_value(sections, "ID", "section", out="seccion_modal")
    out = base.join(busiest, "ID").join(modal, "ID", "left")
    return out.select(
        "ID",
        F.col("n_actividades_unicas_ruc").cast("bigint"),
        F.col("max_actividades_establ").cast("bigint"),
        F.col("n_secciones_ciiu").cast("bigint"),
        "seccion_modal",
        flag(F.col("n_actividades_unicas_ruc") > 1).alias("multiactividad"),
    )


def registry_profile_of(attrs: DataFrame, reg: DataFrame, est: DataFrame, act: DataFrame, cohort: DataFrame, rules: RegistryRules = RegistryRules()) -> DataFrame:
    """One row per cohort member joining attributes, establishment and activity profiles."""
    eco = F.col("codigo_opera_actividad_eco")
    own = F.when(eco.isNotNull() & (F.trim(eco) != ""), F.substring(eco, 1, 1))
    own_div = F.when(eco.isNotNull() & (F.trim(eco) != ""), F.substring(eco, 2, 2))
    base = cohort.select("ID").join(reg.select("ID", "codigo_opera_actividad_eco", "fecha_inicio_actividades"), "ID", "left")
    base = base.join(act.select("ID", "seccion_modal", "n_actividades_unicas_ruc", "n_secciones_ciiu", F.lit(1).alias("_has_act")), "ID", "left")
    base = base.join(
        est.select("ID", "n_establ_total", "tasa_cierre_establ", "n_cierres_24m", "n_aperturas_24m", "n_provincias",
                   "n_abiertos", "n_cerrados", "n_regiones"),
        "ID", "left",
    )
    start = null_outside("fecha_inicio_actividades", F.lit(rules.earliest), F.lit(rules.cutoff))
    division = own_div
    zero = F.lit(0).cast("bigint")
    out = base.select(
        "ID",
        F.coalesce(own, F.col("seccion_modal"), F.lit("Z")).alias("seccion"),
        division.alias("division"),
        flag(division.isin(*rules.risk_divisions)).alias("sector_riesgo"),
        F.coalesce("n_establ_total", zero).alias("n_establ_total"),
        F.coalesce("tasa_cierre_establ", F.lit(0.0)).alias("tasa_cierre_establ"),
        F.coalesce("n_cierres_24m", zero).alias("n_cierres_24m"),
        F.coalesce("n_aperturas_24m", zero).alias("n_aperturas_24m"),
        F.coalesce("n_provincias", zero).alias("n_provincias"),
        F.coalesce("n_actividades_unicas_ruc", zero).alias("n_actividades_unicas_ruc"),
        flag(F.col("_has_act").isNull()).alias("sin_actividad"),
        years_between(start, F.lit(rules.cutoff)).alias("antig_actividad"),
        F.coalesce("n_secciones_ciiu", zero).alias("n_secciones_ciiu"),
        F.coalesce("n_abiertos", zero).alias("n_establ_abiertos"),
        F.coalesce("n_cerrados", zero).alias("n_establ_cerrados"),
        flag(F.col("n_establ_total") > 1).alias("flag_multilocal"),
        flag(F.col("n_regiones") > 1).alias("flag_interregional"),
        flag(F.col("n_actividades_unicas_ruc") > 1).alias("flag_multiactividad"),
    )
    return out.join(attrs.drop("antig_actividad"), "ID", "left")


# ---------------------------------------------------------------- stages and jobs


def _registry_of_cohort(ws: Workspace) -> DataFrame:
    return restrict_to(typed.registry(ws), cohort_stage(ws), "numero_ruc")


def attributes_stage(ws: Workspace) -> DataFrame:
    return ws.stage("registry_attributes", lambda: registry_attributes_of(_registry_of_cohort(ws)))


def establishments_stage(ws: Workspace) -> DataFrame:
    return ws.stage(
        "establishment_profile",
        lambda: establishment_measures(restrict_to(typed.establishments(ws), cohort_stage(ws), "numero_ruc")),
    )


def activities_stage(ws: Workspace) -> DataFrame:
    return ws.stage(
        "activity_profile",
        lambda: activity_measures(restrict_to(typed.activities(ws), cohort_stage(ws), "numero_ruc")),
    )


_PROFILE_COLUMNS = (
    "ID", "seccion", "division", "sector_riesgo", "n_establ_total", "tasa_cierre_establ", "n_cierres_24m",
    "n_aperturas_24m", "n_provincias", "n_actividades_unicas_ruc", "sin_actividad", "antig_actividad",
)


def registry_full_stage(ws: Workspace) -> DataFrame:
    """Registry profile with every descriptor, as used by the integrated table."""

    def build():
        out = registry_profile_of(
            attributes_stage(ws), _registry_of_cohort(ws), establishments_stage(ws), activities_stage(ws), cohort_stage(ws)
        )
        return out

    df = ws.stage("registry_profile_full", build)
    return df


def registry_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Registry attributes of each cohort member."""
    return attributes_stage(Workspace.of(spark, root))


def establishment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Establishment counts, openings, closures and spread per cohort member."""
    return establishments_stage(Workspace.of(spark, root))


def activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Registered activities, sections and modal section per cohort member."""
    return activities_stage(Workspace.of(spark, root))


def registry_profile(spark: SparkSession, root: str) -> DataFrame:
    """One registry profile per cohort member."""
    ws = Workspace.of(spark, root)

    def build():
        return registry_full_stage(ws).select(*_PROFILE_COLUMNS)

    return ws.stage("registry_profile", build, check=lambda df: assert_unique(df, ["ID"], "registry profile"))


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over the raw tables (registered as views under their own
# names) stating what the establishment and activity profiles return; tests
# compare the jobs with them.


def _sql_date(c: str) -> str:
    return (
        f"CAST(coalesce(try_strptime(substr({c}, 1, 10), '%Y-%m-%d'), "
        f"try_strptime(substr({c}, 1, 10), '%d/%m/%Y')) AS DATE)"
    )


ESTABLISHMENT_PROFILE_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
e AS (
    SELECT c.ID, es.estado_establecimiento, es.tipo_establecimiento, coalesce(es.ubicacion_geografica, '') AS place,
           {_sql_date("es.fecha_inicio_actividades")} AS s, {_sql_date("es.fecha_cierre")} AS f
    FROM establishments es JOIN cohort c ON c.ID0 = es.numero_ruc
)
SELECT ID,
       CAST(count(*) AS BIGINT) AS n_establ_total,
       CAST(count(*) FILTER (WHERE estado_establecimiento = 'ABI') AS BIGINT) AS n_abiertos,
       CAST(count(*) FILTER (WHERE estado_establecimiento = 'CER') AS BIGINT) AS n_cerrados,
       CAST(count(*) FILTER (WHERE tipo_establecimiento = 'LOC') AS BIGINT) AS n_locales,
       CAST(count(*) FILTER (WHERE s >= DATE '2024-01-01') AS BIGINT) AS n_aperturas_24m,
       CAST(count(*) FILTER (WHERE f >= DATE '2024-01-01') AS BIGINT) AS n_cierres_24m,
       CAST(count(*) FILTER (WHERE s >= DATE '2024-01-01') - count(*) FILTER (WHERE f >= DATE '2024-01-01') AS BIGINT) AS saldo_neto_24m,
       count(*) FILTER (WHERE estado_establecimiento = 'CER') * 1.0 / count(*) AS tasa_cierre_establ,
       CAST(count(DISTINCT substr(place, 1, 1)) AS BIGINT) AS n_regiones,
       CAST(count(DISTINCT substr(place, 1, 3)) AS BIGINT) AS n_provincias,
       CAST(count(DISTINCT substr(place, 1, 5)) AS BIGINT) AS n_cantones,
       CAST(count(DISTINCT substr(place, 1, 7)) AS BIGINT) AS n_parroquias,
       CAST(max(CASE WHEN tipo_establecimiento = 'MAT' THEN 1 ELSE 0 END) AS INTEGER) AS tiene_matriz
FROM e GROUP BY ID
"""

ACTIVITY_PROFILE_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
pairs AS (
    SELECT DISTINCT c.ID, a.establecimiento, coalesce(substr(a.actividad_economica, 1, 7), '') AS code
    FROM activities a JOIN cohort c ON c.ID0 = a.numero_ruc
), per_est AS (
    SELECT ID, establecimiento, count(*) AS n FROM pairs GROUP BY ID, establecimiento
), sections AS (
    SELECT ID, substr(code, 1, 1) AS section, count(*) AS n FROM pairs WHERE code <> '' GROUP BY ID, section
), modal AS (
    SELECT ID, arg_max(section, n * 10000000 + unicode(section)) AS seccion_modal FROM sections GROUP BY ID
), base AS (
    SELECT ID, count(DISTINCT code) AS n_act, count(DISTINCT substr(code, 1, 1)) AS n_sec FROM pairs GROUP BY ID
)
SELECT b.ID, CAST(b.n_act AS BIGINT) AS n_actividades_unicas_ruc,
       CAST((SELECT max(n) FROM per_est p WHERE p.ID = b.ID) AS BIGINT) AS max_actividades_establ,
       CAST(b.n_sec AS BIGINT) AS n_secciones_ciiu, m.seccion_modal,
       CAST(CASE WHEN b.n_act > 1 THEN 1 ELSE 0 END AS INTEGER) AS multiactividad
FROM base b LEFT JOIN modal m ON m.ID = b.ID
"""

REGISTRY_PROFILE_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
e AS ({ESTABLISHMENT_PROFILE_SQL}),
a AS ({ACTIVITY_PROFILE_SQL}),
b AS (
    SELECT c.ID, r.codigo_opera_actividad_eco AS eco, {_sql_date("r.fecha_inicio_actividades")} AS s
    FROM cohort c JOIN registry r ON r.numero_ruc = c.ID0
), d AS (
    SELECT b.*, CASE WHEN eco IS NOT NULL AND trim(eco) <> '' THEN substr(eco, 2, 2) END AS division FROM b
)
SELECT d.ID,
       CASE WHEN eco IS NOT NULL AND trim(eco) <> '' THEN substr(eco, 1, 1) ELSE coalesce(a.seccion_modal, 'Z') END AS seccion,
       d.division,
       CAST(coalesce(d.division IN ('41', '42', '43', '45', '46', '47', '55', '56'), false) AS INTEGER) AS sector_riesgo,
       CAST(coalesce(e.n_establ_total, 0) AS BIGINT) AS n_establ_total,
       coalesce(e.tasa_cierre_establ, 0.0) AS tasa_cierre_establ,
       CAST(coalesce(e.n_cierres_24m, 0) AS BIGINT) AS n_cierres_24m,
       CAST(coalesce(e.n_aperturas_24m, 0) AS BIGINT) AS n_aperturas_24m,
       CAST(coalesce(e.n_provincias, 0) AS BIGINT) AS n_provincias,
       CAST(coalesce(a.n_actividades_unicas_ruc, 0) AS BIGINT) AS n_actividades_unicas_ruc,
       CAST(a.ID IS NULL AS INTEGER) AS sin_actividad,
       CASE WHEN s BETWEEN DATE '1970-01-01' AND DATE '2025-12-31' THEN date_diff('day', s, DATE '2025-12-31') / 365.25 END
           AS antig_actividad
FROM d LEFT JOIN e ON e.ID = d.ID LEFT JOIN a ON a.ID = d.ID
"""
