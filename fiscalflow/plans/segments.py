"""Segmentation and review ranking of the cohort.

integrated table -> feature matrix -> K-means segments -> atypicality
score, in-cluster percentile and review tier -> cluster summaries.

Every fitted parameter (medians, caps, means and deviations, centroids) is
stored next to the table it produced, so scoring reuses the fitted model
instead of refitting it. Per-row work is column expressions or the tiled
distance operator; only parameters reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalflow.operators import ml
from fiscalflow.operators.distance import silhouette_per_row, silhouettes_per_row
from fiscalflow.operators.relational import percentile_rank, quantile_tiers, quantiles, sample_stratified
from fiscalflow.plans.context import Workspace
from fiscalflow.plans.features import DEFAULT_SPEC, FeatureSpec
from fiscalflow.plans.integrated import integrated_stage
from fiscalflow.session import stored

K = 3
STARTS = 20
MAX_ITER = 500
SEED = 42
SCORE_WEIGHTS = (0.6, 0.4)
TIER_CUTS = {5: 0.99, 4: 0.95, 3: 0.90, 2: 0.80}
EPS = 1e-9


# ---------------------------------------------------------------- feature matrix


def prepare_matrix(integrated: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(matrix, parameters): impute, cap, log and standardize the selected features.

    Caps are fitted on the observed values before imputation. The parameter
    table has one row per feature with its median, cap, log mark, mean and
    population deviation.
    """
    spark = integrated.sparkSession
    sel = list(spec.selected)
    med_cols = [c for c in sel if c in spec.median_imputed]
    zero_cols = [c for c in sel if c not in spec.median_imputed]
    caps = ml.fit_caps(integrated, {c: p for c, p in spec.caps.items() if c in sel})
    df = integrated.select("ID", *sel)
    df, medians = ml.impute(df, zero_cols, med_cols)
    df = ml.cap(df, caps)
    logged = [c for c in spec.logged if c in sel]
    df = ml.log_transform(df, logged)
    std = ml.fit_standardizer(df, sel)
    matrix = ml.standardize(df, std).select("ID", *[F.col(c).cast("double") for c in sel])
    params = spark.createDataFrame(
        [(c, medians.get(c), caps.get(c), int(c in logged), float(std[c][0]), float(std[c][1])) for c in sel],
        "feature string, mediana double, tope double, log int, media double, desviacion double",
    )
    return matrix, params


def matrix_stage(ws: Workspace, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    def build():
        matrix, params = prepare_matrix(integrated_stage(ws), spec)
        ws.stage("feature_params", lambda: params)
        return matrix

    return ws.stage("feature_matrix", build)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The clustering matrix: ID plus the 68 prepared features, no nulls."""
    return matrix_stage(Workspace.of(spark, root))


# ---------------------------------------------------------------- K-means


def fit_segments(matrix: DataFrame, cols: list[str], k: int = K, starts: int = STARTS, max_iter: int = MAX_ITER, seed: int = SEED) -> ml.KMeansFit:
    """Best-of-``starts`` K-means on the matrix, clusters numbered by descending size."""
    return fit_each_k(matrix, cols, [k], starts, max_iter, seed)[0]


def fit_each_k(matrix: DataFrame, cols: list[str], ks: list[int], starts: int, max_iter: int, seed: int = SEED) -> list[ml.KMeansFit]:
    """The same for several K, which share every pass over the matrix."""
    # Every pass reads all rows again, so they are spread over all cores and not left in the few files of the table.
    cores = matrix.sparkSession.sparkContext.defaultParallelism
    rows = matrix.select("ID", *cols).repartition(cores, "ID").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [ml.relabel_by_size(fit) for fit in ml.kmeans_sweep(rows, "ID", cols, ks, starts, max_iter, seed)]
    finally:
        rows.unpersist()


def model_table(spark: SparkSession, fit: ml.KMeansFit) -> DataFrame:
    """The fitted model as rows: one per cluster with size, centroid, inertia and iterations."""
    rows = [(j, int(fit.sizes[j]), [float(x) for x in fit.centroids[j]], float(fit.inertia), int(fit.iterations), int(fit.seed)) for j in range(fit.k)]
    return spark.createDataFrame(rows, "cluster int, n bigint, centroide array<double>, inercia double, iteraciones int, semilla int")


def model_stage(ws: Workspace) -> DataFrame:
    def build():
        matrix = matrix_stage(ws)
        cols = [c for c in matrix.columns if c != "ID"]
        return model_table(ws.spark, fit_segments(matrix, cols))

    return ws.stage("kmeans_model", build)


def model_rows(model: DataFrame, cols: list[str]) -> DataFrame:
    """The stored model with one row per cluster and feature; ``cols`` names the centroid's coordinates."""
    named = F.arrays_zip(F.array(*[F.lit(c) for c in cols]).alias("feature"), F.col("centroide"))
    return model.select("cluster", F.inline(named).alias("feature", "centroide"), "n", "inercia", "iteraciones", F.col("semilla").cast("bigint").alias("semilla"))


def kmeans_model(spark: SparkSession, root: str) -> DataFrame:
    """The fitted K-means model: centroid coordinates and size of each cluster, and the kept start."""
    ws = Workspace.of(spark, root)
    return model_rows(model_stage(ws), [c for c in matrix_stage(ws).columns if c != "ID"])


def labels_stage(ws: Workspace) -> DataFrame:
    def build():
        matrix = matrix_stage(ws)
        cols = [c for c in matrix.columns if c != "ID"]
        cents = [r["centroide"] for r in model_stage(ws).orderBy("cluster").collect()]
        return ml.assign_nearest(matrix, cols, cents).select("ID", "cluster", "dist_centroide")

    return ws.stage("kmeans_labels", build)


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means labels (K = 3, best of 20 starts) with each member's distance to its centroid."""
    return labels_stage(Workspace.of(spark, root))


# ---------------------------------------------------------------- atypicality


def score_atypicality(labels: DataFrame, silhouettes: DataFrame, weights=SCORE_WEIGHTS) -> DataFrame:
    """Score = w1 mm(distance) + w2 (1 - mm(silhouette)), with percentile and tier inside the cluster.

    mm(x) = (x - min) / (max - min + 1e-9) over all rows. The global extremes
    are one aggregated row, joined back as a single-row table.
    """
    df = labels.join(silhouettes.select("ID", F.col("silhouette").alias("silueta_individual")), "ID", "left")
    ext = df.agg(
        F.min("dist_centroide").alias("_dmin"), F.max("dist_centroide").alias("_dmax"),
        F.min("silueta_individual").alias("_smin"), F.max("silueta_individual").alias("_smax"),
    )
    df = df.crossJoin(F.broadcast(ext))
    mm_d = (F.col("dist_centroide") - F.col("_dmin")) / (F.col("_dmax") - F.col("_dmin") + EPS)
    mm_s = (F.col("silueta_individual") - F.col("_smin")) / (F.col("_smax") - F.col("_smin") + EPS)
    df = df.withColumn("score_atipicidad", F.lit(weights[0]) * mm_d + F.lit(weights[1]) * (1 - mm_s)).drop("_dmin", "_dmax", "_smin", "_smax")
    # Ranks are joined back on the score, so it is computed once and stored.
    df = stored(df, "atypicality-scores")
    df = percentile_rank(df, "cluster", "score_atipicidad", out="percentil_intracluster")
    df = quantile_tiers(df, "cluster", "score_atipicidad", TIER_CUTS, out="nivel_prioridad", method="type7")
    return df.select("ID", "cluster", "dist_centroide", "silueta_individual", "score_atipicidad", "percentil_intracluster", "nivel_prioridad")


def scores_stage(ws: Workspace) -> DataFrame:
    def build():
        matrix = matrix_stage(ws)
        cols = [c for c in matrix.columns if c != "ID"]
        labels = labels_stage(ws)
        sil = silhouette_per_row(matrix.join(labels.select("ID", "cluster"), "ID"), "ID", cols, "cluster")
        return score_atypicality(labels, sil.select("ID", "silhouette"))

    return ws.stage("atypicality_scores", build)


def atypicality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Atypicality score, in-cluster percentile and review tier of every cohort member."""
    return scores_stage(Workspace.of(spark, root))


# ---------------------------------------------------------------- summaries


def priority_summary_of(scores: DataFrame) -> DataFrame:
    """Members, percent of the cluster, mean and median score per (cluster, tier)."""
    sizes = scores.groupBy("cluster").agg(F.count("*").alias("_nk"))
    g = scores.groupBy("cluster", "nivel_prioridad").agg(F.count("*").alias("n"), F.avg("score_atipicidad").alias("score_medio"))
    med = quantiles(scores, ["cluster", "nivel_prioridad"], "score_atipicidad", {"score_mediana": 0.5}, method="type7").drop("n")
    out = g.join(sizes, "cluster").join(med, ["cluster", "nivel_prioridad"], "left")
    return out.select(
        "cluster", "nivel_prioridad", F.col("n").cast("bigint").alias("n"), (F.col("n") * 100.0 / F.col("_nk")).alias("pct"),
        "score_medio", "score_mediana",
    )


def priority_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review-priority counts and score statistics per cluster and tier."""
    return priority_summary_of(scores_stage(Workspace.of(spark, root)))


def box_stats_of(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outlier count, p90 and p95 of ``value`` per group."""
    q = quantiles(df, [by], value, {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.90, "p95": 0.95}, method="type7").drop("n")
    j = df.select(by, value).join(q, by)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    x = F.col(value)
    g = j.groupBy(by, "q1", "median", "q3", "p90", "p95").agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_lo"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_hi"),
        F.count_if((x < lo_fence) | (x > hi_fence)).cast("bigint").alias("n_outliers"),
    )
    return g.select(by, "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers", "p90", "p95")


def cluster_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the atypicality score per cluster."""
    return box_stats_of(scores_stage(Workspace.of(spark, root)), "cluster", "score_atipicidad")


def _unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "feature", value: str = "valor") -> DataFrame:
    return df.select(
        *ids, F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])).alias("_kv")
    ).select(*ids, f"_kv.{name}", f"_kv.{value}")


def typical_vs_atypical_of(scores: DataFrame, integrated: DataFrame, features: list[str]) -> DataFrame:
    """Per (cluster, feature): sizes and medians of typical (percentile <= 50) and atypical (>= 95) members."""
    grp = F.when(F.col("percentil_intracluster") <= 50, F.lit("t")).when(F.col("percentil_intracluster") >= 95, F.lit("a"))
    base = scores.select("ID", "cluster", grp.alias("grupo")).filter(F.col("grupo").isNotNull())
    sizes = base.groupBy("cluster").agg(F.count_if(F.col("grupo") == "t").alias("n_tipico"), F.count_if(F.col("grupo") == "a").alias("n_atipico"))
    long = _unpivot(base.join(integrated.select("ID", *features), "ID"), ["cluster", "grupo"], features)
    med = quantiles(long, ["cluster", "feature", "grupo"], "valor", {"m": 0.5}, method="type7").drop("n")
    wide = med.groupBy("cluster", "feature").agg(
        F.max(F.when(F.col("grupo") == "t", F.col("m"))).alias("med_tipico"),
        F.max(F.when(F.col("grupo") == "a", F.col("m"))).alias("med_atipico"),
    )
    clusters = scores.select("cluster").distinct()
    names = scores.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    grid = clusters.crossJoin(F.broadcast(names))
    out = grid.join(wide, ["cluster", "feature"], "left").join(sizes, "cluster", "left")
    gap = F.abs(F.col("med_atipico") - F.col("med_tipico"))
    brecha = F.when(F.col("med_tipico") == 0, gap).otherwise(gap / (F.abs(F.col("med_tipico")) + EPS))
    out = out.withColumn("brecha", brecha)
    # Ranking within a cluster runs over that cluster's features only (at most the feature count).
    w = Window.partitionBy("cluster").orderBy(F.desc_nulls_last("brecha"))
    rank = F.when(F.col("brecha").isNotNull(), F.dense_rank().over(w))
    return out.select(
        "cluster", "feature", F.coalesce(F.col("n_tipico"), F.lit(0)).cast("bigint").alias("n_tipico"),
        F.coalesce(F.col("n_atipico"), F.lit(0)).cast("bigint").alias("n_atipico"), "med_tipico", "med_atipico", "brecha",
        rank.cast("int").alias("rank_brecha"),
    )


def typical_vs_atypical(spark: SparkSession, root: str) -> DataFrame:
    """Typical against atypical members of each cluster on the original-scale features."""
    ws = Workspace.of(spark, root)
    return typical_vs_atypical_of(scores_stage(ws), integrated_stage(ws), list(DEFAULT_SPEC.selected))


def top_drivers(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    """Per cluster, the features whose medians most separate atypical from typical members."""
    t = typical_vs_atypical(spark, root)
    return t.filter(F.col("rank_brecha") <= n).select("cluster", "feature", "med_tipico", "med_atipico", "brecha", "rank_brecha")


def profile_measures(integrated: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> list[str]:
    """Candidate features and flags that the integrated table has."""
    return [c for c in spec.candidates + spec.flags if c in integrated.columns]


def cluster_profile_of(labels: DataFrame, integrated: DataFrame, measures: list[str]) -> DataFrame:
    """Per (cluster, measure): size, share, median, mean and non-null count on the original scale."""
    base = labels.select("ID", "cluster").join(integrated.select("ID", *measures), "ID")
    sizes = base.groupBy("cluster").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n").alias("_tot"))
    long = _unpivot(base, ["cluster"], measures, name="measure")
    stats = long.groupBy("cluster", "measure").agg(F.avg("valor").alias("media"), F.count("valor").cast("bigint").alias("n_validos"))
    med = quantiles(long, ["cluster", "measure"], "valor", {"mediana": 0.5}, method="type7").drop("n")
    out = stats.join(med, ["cluster", "measure"], "left").join(sizes, "cluster").crossJoin(F.broadcast(total))
    return out.select(
        "cluster", "measure", F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("_tot")).alias("share"), "mediana", "media", "n_validos"
    )


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, share, medians and flag rates of each cluster."""
    ws = Workspace.of(spark, root)
    integ = integrated_stage(ws)
    return cluster_profile_of(labels_stage(ws), integ, profile_measures(integ))


def relative_profile_of(profile: DataFrame) -> DataFrame:
    """Cluster medians rescaled per measure to (m - min) / (max - min + 1e-9) across clusters."""
    ext = profile.groupBy("measure").agg(F.min("mediana").alias("_lo"), F.max("mediana").alias("_hi"))
    j = profile.select("cluster", "measure", "mediana").join(ext, "measure")
    return j.select("cluster", "measure", "mediana", ((F.col("mediana") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + EPS)).alias("relativo"))


def relative_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cluster medians on one 0-1 axis per measure."""
    return relative_profile_of(cluster_profile(spark, root))


def payment_ratio_of(labels: DataFrame, integrated: DataFrame, ratio: str = "ratio_pago_causado") -> DataFrame:
    """Median and mean paid / assessed VAT per cluster, and percent of all members at >= 1 and at 0."""
    base = labels.select("ID", "cluster").join(integrated.select("ID", ratio), "ID")
    g = base.groupBy("cluster").agg(
        F.avg(ratio).alias("media"),
        (F.count_if(F.col(ratio) >= 1) * 100.0 / F.count("*")).alias("pct_ge_1"),
        (F.count_if(F.col(ratio) == 0) * 100.0 / F.count("*")).alias("pct_cero"),
    )
    med = quantiles(base, ["cluster"], ratio, {"mediana": 0.5}, method="type7").drop("n")
    return g.join(med, "cluster", "left").select("cluster", "mediana", "media", "pct_ge_1", "pct_cero")


def payment_ratio_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    """VAT paid against VAT assessed across clusters."""
    ws = Workspace.of(spark, root)
    return payment_ratio_of(labels_stage(ws), integrated_stage(ws))


def stratified_sample(spark: SparkSession, root: str, n: int = 15000, seed: int = SEED) -> DataFrame:
    """Proportional stratified sample of members by cluster, reproducible from the seed."""
    labels = labels_stage(Workspace.of(spark, root)).select("ID", "cluster")
    return sample_stratified(labels, "ID", "cluster", n, seed).select("ID", "cluster")


# ---------------------------------------------------------------- validity


def validity_of(matrix: DataFrame, scores: DataFrame, cols: list[str]) -> DataFrame:
    """Mean silhouette, Davies-Bouldin and Calinski-Harabasz of one labeling.

    ``scores`` holds each row's cluster and its silhouette (``silueta_individual``).
    """
    df = matrix.join(scores.select("ID", "cluster"), "ID")
    sil = scores.agg(F.avg("silueta_individual")).first()[0]
    k = df.select("cluster").distinct().count()
    n = df.count()
    db = ml.davies_bouldin(df, cols, "cluster")
    ch = ml.calinski_harabasz(df, cols, "cluster")
    return matrix.sparkSession.createDataFrame(
        [(int(k), int(n), sil, db, ch)], "k int, n bigint, silhouette double, davies_bouldin double, calinski_harabasz double"
    )


def cluster_validity(spark: SparkSession, root: str) -> DataFrame:
    """Validity indices of the chosen K-means labeling over all members."""
    ws = Workspace.of(spark, root)
    matrix = matrix_stage(ws)
    cols = [c for c in matrix.columns if c != "ID"]
    return validity_of(matrix, scores_stage(ws), cols)


def sweep_of(matrix: DataFrame, ks: list[int], starts: int, max_iter: int) -> DataFrame:
    """Inertia and validity indices of the best K-means labeling of ``matrix`` for each K."""
    cols = [c for c in matrix.columns if c != "ID"]
    fits = fit_each_k(matrix, cols, ks, starts, max_iter)
    labeled = matrix
    for fit in fits:
        labels = ml.assign_nearest(matrix, cols, fit.centroids)
        labeled = labeled.join(labels.select("ID", F.col("cluster").alias(f"k{fit.k}")), "ID")
    means = silhouettes_per_row(stored(labeled, "sweep-labels"), "ID", cols, [f"k{fit.k}" for fit in fits]).groupBy("run").agg(F.avg("silhouette"))
    silhouettes = dict(means.collect())  # one row per K
    rows = [(int(fit.k), float(fit.inertia), *ml.indices_from_fit(fit), silhouettes.get(run)) for run, fit in enumerate(fits)]
    return matrix.sparkSession.createDataFrame(rows, "k int, inertia double, davies_bouldin double, calinski_harabasz double, silhouette double")


def sweep_k(spark: SparkSession, root: str, ks=range(2, 11), starts: int = 10, max_iter: int = 300) -> DataFrame:
    """Inertia and validity indices of the best K-means labeling for each K."""
    return sweep_of(matrix_stage(Workspace.of(spark, root)), list(ks), starts, max_iter)
