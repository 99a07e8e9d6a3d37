"""Generic joins, aggregations, windows, sampling and set operations.

Nothing here knows about tax. Functions take column names and return
DataFrames. Two rules hold throughout:

* no step gathers a whole group, table or column into one task or the
  driver: exact ranks come from range partitioning plus small offset tables,
  and group statistics use partial (map-side) aggregation;
* broadcasts are left to adaptive execution, which only broadcasts a side
  whose measured size is under ``spark.sql.autoBroadcastJoinThreshold``;
  explicit hints are used only for tables of fixed size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.session import stored

# ---------------------------------------------------------------- checks


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise when ``keys`` repeat in ``df``."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        row = dup[0].asDict()
        raise ValueError(f"{what}: key {[row[k] for k in keys]} appears {row['count']} times")


def checked_join(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "left", cardinality: str = "m:1") -> DataFrame:
    """Join after checking that the side declared unique has unique keys."""
    if cardinality in ("1:1", "1:m"):
        assert_unique(a, keys, "left side")
    if cardinality in ("1:1", "m:1"):
        assert_unique(b, keys, "right side")
    return a.join(b, list(keys), how)


# ---------------------------------------------------------------- joins


def restrict_to(df: DataFrame, cohort: DataFrame, left_key: str, cohort_key: str = "ID0", attach: Sequence[str] = ("ID",)) -> DataFrame:
    """Keep rows of cohort members and attach their columns (by default ``ID``)."""
    c = cohort.select(F.col(cohort_key).alias(left_key), *attach)
    return df.join(c, left_key, "inner")


def keep_obligated(df: DataFrame, obligations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose composite key matches a row of ``obligations``."""
    return df.join(obligations.select(*keys).distinct(), list(keys), "left_semi")


def exclude(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is listed in ``ids``."""
    return df.join(ids.select(key), key, "left_anti")


def attach(spine: DataFrame, df: DataFrame, key: str | Sequence[str], found_flag: str | None = None) -> DataFrame:
    """Left join that records in ``found_flag`` whether a match was found."""
    keys = [key] if isinstance(key, str) else list(key)
    if found_flag:
        df = df.withColumn(found_flag, F.lit(1))
    out = spine.join(df, keys, "left")
    if found_flag:
        out = out.withColumn(found_flag, F.coalesce(F.col(found_flag), F.lit(0)))
    return out


def merge_outer(a: DataFrame, b: DataFrame, keys: Sequence[str], indicator: str = "_merge") -> DataFrame:
    """Full outer join with a marker: 1 left only, 2 right only, 3 both."""
    out = a.withColumn("_in_a", F.lit(1)).join(b.withColumn("_in_b", F.lit(1)), list(keys), "full")
    marker = F.when(F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull(), 3).when(F.col("_in_a").isNotNull(), 1).otherwise(2)
    return out.withColumn(indicator, marker).drop("_in_a", "_in_b")


def lookup(df: DataFrame, dim: DataFrame, key: str | Sequence[str], fixed_size: bool = False) -> DataFrame:
    """Decode a key through a catalogue, keeping unmatched rows.

    ``fixed_size`` marks a catalogue whose size does not grow with the data;
    only then is it broadcast explicitly.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(F.broadcast(dim) if fixed_size else dim, keys, "left")


# ---------------------------------------------------------------- aggregations


def hhi(df: DataFrame, key: str | Sequence[str], counterparty: str, amount: str, empty=0.0, prefix: str = "") -> DataFrame:
    """Concentration sum((x_i / sum x)^2) over counterparty totals, with the counterparty count.

    Amounts are first summed per counterparty, then per key. ``empty`` is the
    value when the key's total is not positive.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per = df.groupBy(*keys, counterparty).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("_x"))
    return per.groupBy(*keys).agg(
        F.when(F.sum("_x") > 0, F.try_divide(F.sum(F.col("_x") * F.col("_x")), F.sum("_x") * F.sum("_x")))
        .otherwise(F.lit(empty))
        .alias(f"{prefix}hhi"),
        F.count("*").alias(f"{prefix}n_counterparties"),
    )


def weighted_mean(value: str, weight: str) -> Column:
    """sum(value * weight) / sum(weight) over positive weights (aggregate expression)."""
    w = F.when(F.col(weight) > 0, F.col(weight))
    return F.try_divide(F.sum(F.col(value) * w), F.sum(w))


def variation(df: DataFrame, key: str | Sequence[str], period: str | Sequence[str], amount: str, prefix: str = "") -> DataFrame:
    """Coefficient of variation of period totals and the count of positive periods.

    CV = sample sd / mean of the per-period totals; null for a single period
    or a mean that is not positive.
    """
    keys = [key] if isinstance(key, str) else list(key)
    periods = [period] if isinstance(period, str) else list(period)
    per = df.groupBy(*keys, *periods).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("_t"))
    return per.groupBy(*keys).agg(
        F.when((F.count("*") > 1) & (F.avg("_t") > 0), F.try_divide(F.stddev_samp("_t"), F.avg("_t"))).alias(f"{prefix}cv"),
        F.count_if(F.col("_t") > 0).alias(f"{prefix}n_positive"),
    )


def modal_value(df: DataFrame, key: str | Sequence[str], value: str, out: str = "modal") -> DataFrame:
    """Most frequent non-null value per key; a tie goes to the greatest value."""
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).count()
    return counts.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(F.col("count"), F.col(value))).alias(out))


def distinct_counts(df: DataFrame, key: str, cols: Mapping[str, str], null_as_value: bool = True) -> DataFrame:
    """Exact distinct counts per key; with ``null_as_value`` a null counts as the empty text."""
    exprs = []
    for out, c in cols.items():
        x = F.coalesce(F.col(c).cast("string"), F.lit("")) if null_as_value else F.col(c)
        exprs.append(F.count_distinct(x).alias(out))
    return df.groupBy(key).agg(*exprs)


def frequency(df: DataFrame, c: str) -> DataFrame:
    """Count, percent and cumulative percent per value (null included), by count descending then value."""
    counts = df.groupBy(c).agg(F.count("*").alias("n"))
    # The frequency table has one row per distinct value, so a global window
    # over it is small.
    w_all = Window.partitionBy()
    order = Window.orderBy(F.desc("n"), F.asc_nulls_first(c)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = counts.withColumn("pct", F.col("n") * 100.0 / F.sum("n").over(w_all))
    return out.withColumn("pct_acumulado", F.sum("pct").over(order))


def crosstab(df: DataFrame, row: str, column: str, total_label: str = "TOTAL") -> DataFrame:
    """Two-way counts with row, column and grand margins and row percents."""
    cube = df.cube(row, column).agg(F.count("*").alias("n"), F.grouping_id().alias("_g"))
    cells = cube.select(
        F.when(F.col("_g").isin(2, 3), F.lit(total_label)).otherwise(F.col(row)).alias(row),
        F.when(F.col("_g").isin(1, 3), F.lit(total_label)).otherwise(F.col(column)).alias(column),
        "n",
    )
    row_tot = cells.filter(F.col(column) == total_label).select(row, F.col("n").alias("_rt"))
    return cells.join(row_tot, row, "left").withColumn("pct_fila", F.try_divide(F.col("n") * 100.0, F.col("_rt"))).drop("_rt")


def stats_with_total(df: DataFrame, by: str, aggs: Sequence[Column]) -> DataFrame:
    """Statistics per value of ``by`` plus a grand-total row where ``by`` is null."""
    return df.rollup(by).agg(*aggs)


# ---------------------------------------------------------------- exact quantiles


def _rank_parts(p: float, method: str, n: Column):
    """Lower/upper 1-based ranks and the weight of the upper one for quantile p."""
    if method == "type2":
        share = Fraction(str(p))
        if share.denominator > 1_000_000:
            raise ValueError(f"{p} has more than six decimals, so whether n p is whole cannot be decided exactly")
        prod = n * F.lit(share.numerator)
        rest = prod % share.denominator
        whole = rest == 0
        lo = ((prod - rest) / share.denominator + F.when(whole, 0).otherwise(1)).cast("bigint")
        hi = F.when(whole, lo + 1).otherwise(lo)
        weight = F.when(whole, F.lit(0.5)).otherwise(F.lit(0.0))
    elif method == "type7":
        h = (n - 1) * F.lit(p) + 1
        lo = F.floor(h).cast("bigint")
        hi = F.ceil(h).cast("bigint")
        weight = h - F.floor(h)
    else:
        raise ValueError(f"unknown quantile method {method}")
    lo = F.greatest(F.lit(1).cast("bigint"), F.least(lo, n))
    hi = F.greatest(F.lit(1).cast("bigint"), F.least(hi, n))
    return lo, hi, weight


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ps: Mapping[str, float],
    method: str = "type2",
    partitions: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys`` (nulls skipped), plus ``n``.

    ``count`` names a column that says how often a row's value occurs.
    ``method`` is ``type2`` (P = n p: mean of x(P) and x(P+1) when P is whole,
    else x(ceil P)) or ``type7`` (linear interpolation between order
    statistics). Whether n p is whole is decided in integer arithmetic.

    Plan: value counts (map-side combined) are range-partitioned on
    (keys, value); each partition's per-group totals form a small table whose
    running sums give every slice its rank offset. Ranks inside a slice come
    from a window over that slice only, so a huge group is spread over many
    tasks and never sorted in one. Each value-count row then tests whether it
    holds a wanted rank, and a partial aggregation picks the values.
    """
    keys = list(keys)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vc = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg((F.sum(count) if count else F.count("*")).alias("_c"))
    # Stored, so that every use below sees the same split points.
    vc = stored(vc.repartitionByRange(partitions, *keys, value).withColumn("_pid", F.spark_partition_id()), "value-counts")
    slice_tot = vc.groupBy("_pid", *keys).agg(F.sum("_c").alias("_slice"))
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy()
    run = wk.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = slice_tot.select(
        "_pid", *keys,
        (F.sum("_slice").over(run) - F.col("_slice")).alias("_off"),
        F.sum("_slice").over(wk).alias("n"),
    )
    w_in = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = vc.withColumn("_run", F.sum("_c").over(w_in)).join(offsets, ["_pid", *keys], "inner")
    ranked = ranked.withColumn("_cum", F.col("_off") + F.col("_run")).withColumn("_prev", F.col("_cum") - F.col("_c"))
    aggs = [F.first("n").alias("n")]
    finals = {}
    for name, p in ps.items():
        lo, hi, weight = _rank_parts(p, method, F.col("n"))
        ranked = ranked.withColumns({f"_lo_{name}": lo, f"_hi_{name}": hi, f"_w_{name}": weight})
        has_lo = (F.col("_prev") < F.col(f"_lo_{name}")) & (F.col(f"_lo_{name}") <= F.col("_cum"))
        has_hi = (F.col("_prev") < F.col(f"_hi_{name}")) & (F.col(f"_hi_{name}") <= F.col("_cum"))
        aggs += [
            F.max(F.when(has_lo, F.col(value))).alias(f"_xlo_{name}"),
            F.max(F.when(has_hi, F.col(value))).alias(f"_xhi_{name}"),
            F.max(F.col(f"_w_{name}")).alias(f"_wt_{name}"),
        ]
        finals[name] = F.col(f"_xlo_{name}") + F.col(f"_wt_{name}") * (F.col(f"_xhi_{name}") - F.col(f"_xlo_{name}"))
    grouped = ranked.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, "n", *[e.cast("double").alias(k) for k, e in finals.items()])


def quantile_of_column(df: DataFrame, value: str, p: float, method: str = "type7"):
    """A single global exact quantile as a Python float (one small result row)."""
    row = quantiles(df, [], value, {"q": p}, method).collect()
    return None if not row else row[0]["q"]


def winsorize(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    lower: float | None,
    upper: float | None,
    method: str = "type2",
) -> DataFrame:
    """Cap each column at its own quantiles within the groups of ``by``; null stays null.

    All columns are capped from one pass: the columns are unpivoted to
    (group, column, value), :func:`quantiles` runs once grouped by (group,
    column), and the small table of caps (one row per group) is joined back.
    """
    by = list(by)
    ps = {}
    if upper is not None:
        ps["_hi"] = upper
    if lower is not None:
        ps["_lo"] = lower
    if not ps or not cols:
        return df
    long = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(c).alias("_var"), F.col(c).cast("double").alias("_val")) for c in cols])).alias("_kv"),
    ).select(*by, "_kv._var", "_kv._val")
    q = quantiles(long, [*by, "_var"], "_val", ps, method=method)
    caps = q.groupBy(*by).pivot("_var", list(cols)).agg(*[F.first(k).alias(k) for k in ps])
    if len(ps) == 1:
        (only,) = ps
        caps = caps.withColumnsRenamed({c: f"{c}_{only}" for c in cols})
    out = df.join(caps, by, "left") if by else df.crossJoin(caps)
    capped = {}
    for c in cols:
        x = F.col(c)
        v = x
        if upper is not None:
            hi = F.col(f"{c}__hi")
            v = F.when(x.isNotNull() & hi.isNotNull() & (x > hi), hi).otherwise(v)
        if lower is not None:
            lo = F.col(f"{c}__lo")
            v = F.when(x.isNotNull() & lo.isNotNull() & (x < lo), lo).otherwise(v)
        capped[c] = v.cast(df.schema[c].dataType)
    return out.withColumns(capped).select(*df.columns)


# ---------------------------------------------------------------- windows


def with_group_stats(df: DataFrame, keys: Sequence[str], stats: Mapping[str, Column]) -> DataFrame:
    """Put group aggregates on each row of the group."""
    w = Window.partitionBy(*keys)
    return df.withColumns({name: agg.over(w) for name, agg in stats.items()})


def keep_by_priority(df: DataFrame, keys: Sequence[str], priority: Column, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the least ``priority``, ties broken by ``tiebreak``.

    Done as a grouped ``min_by`` so that rows are combined map-side before
    the shuffle rather than sorted per key.
    """
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(priority.alias("_p"), *[F.col(t) for t in tiebreak])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def dense_id(df: DataFrame, key: str, out: str = "ID", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending ``key`` order without a single-partition window.

    Rows are range-partitioned on the key, numbered inside each partition,
    and shifted by the running count of the preceding partitions (a table
    with one row per partition).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that the sizes and the numbered rows come from the same split points.
    parts = stored(df.repartitionByRange(partitions, key).withColumn("_pid", F.spark_partition_id()), "key-order")
    local = parts.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(key)))
    sizes = parts.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_off"),
    )
    # ``offsets`` has one row per partition: bounded by the partition count.
    numbered = local.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_pid", "_rn", "_off")


def active_window(df: DataFrame, key: str, period: str, is_active: Column, out: str = "in_window") -> DataFrame:
    """Mark rows from the key's first active period to its last, inclusive."""
    w = Window.partitionBy(key)
    first = F.min(F.when(is_active, F.col(period))).over(w)
    last = F.max(F.when(is_active, F.col(period))).over(w)
    return df.withColumn(out, F.when((F.col(period) >= first) & (F.col(period) <= last), 1).otherwise(0))


def value_ranks(counts: DataFrame, keys: Sequence[str], value: str, sizes: Sequence[str]) -> DataFrame:
    """Average-tie rank (1-based) of each distinct value within its group, once per count column of ``sizes``.

    ``counts`` has one row per group and value. Each column of ``sizes`` counts
    the value's rows in some selection of rows, and ``<column>_rank`` is the
    rank within that selection; ``<column>_total`` is the selection's size.

    The counts are range-partitioned on (keys, value), each partition's
    per-group totals give the offsets, and only a partition's own slice is
    ordered. A large group is therefore never sorted in one task.
    """
    keys = list(keys)
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that every use below sees the same split points.
    vc = stored(counts.repartitionByRange(partitions, *keys, value).withColumn("_pid", F.spark_partition_id()), "value-counts")
    slices = vc.groupBy("_pid", *keys).agg(*[F.sum(c).alias(f"_slice_{c}") for c in sizes])
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy()
    run = wk.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = slices.select(
        "_pid", *keys,
        *[(F.sum(f"_slice_{c}").over(run) - F.col(f"_slice_{c}")).alias(f"_off_{c}") for c in sizes],
        *[F.sum(f"_slice_{c}").over(wk).alias(f"{c}_total") for c in sizes],
    )
    w_in = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = vc.select("*", *[F.sum(c).over(w_in).alias(f"_run_{c}") for c in sizes]).join(offsets, ["_pid", *keys])
    # Rows tied at one value occupy ranks prev+1..cum; their average is prev + (c + 1) / 2.
    return ranked.select(
        *keys, value,
        *[(F.col(f"_off_{c}") + F.col(f"_run_{c}") - F.col(c) + (F.col(c) + 1) / 2.0).alias(f"{c}_rank") for c in sizes],
        *[f"{c}_total" for c in sizes],
    )


def average_rank(df: DataFrame, keys: Sequence[str], value: str, out: str = "rank", size: str | None = None) -> DataFrame:
    """Average-tie rank (1-based) of ``value`` within the groups of ``keys``; null values get no rank.

    With ``size`` the group's count of non-null values is added too.
    """
    keys = list(keys)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    ranks = value_ranks(counts, keys, value, ["_c"]).withColumnRenamed("_c_rank", out)
    ranks = ranks.withColumnRenamed("_c_total", size) if size else ranks.drop("_c_total")
    return df.join(ranks, [*keys, value], "left")


def percentile_rank(df: DataFrame, by: str, value: str, out: str = "percentile") -> DataFrame:
    """Average-tie rank of ``value`` within its group divided by the group size, times 100."""
    ranked = average_rank(df, [by], value, out="_avg_rank", size="_group_n")
    return ranked.withColumn(out, F.col("_avg_rank") * 100.0 / F.col("_group_n")).drop("_avg_rank", "_group_n")


def quantile_tiers(df: DataFrame, by: str, value: str, cuts: Mapping[int, float], out: str = "tier", method: str = "type7") -> DataFrame:
    """Tier per row: the highest tier whose group quantile the value reaches, else 1.

    ``cuts`` maps a tier to a probability, e.g. {5: 0.99, 4: 0.95, 3: 0.90, 2: 0.80}.
    """
    names = {t: f"_q{t}" for t in cuts}
    q = quantiles(df, [by], value, {names[t]: p for t, p in cuts.items()}, method).drop("n")
    tier = None
    for t in sorted(cuts, reverse=True):
        cond = F.col(value) >= F.col(names[t])
        tier = F.when(cond, F.lit(t)) if tier is None else tier.when(cond, F.lit(t))
    tier = tier.otherwise(F.lit(1)) if tier is not None else F.lit(1)
    return df.join(q, by, "left").withColumn(out, tier.cast("int")).drop(*names.values())


# ---------------------------------------------------------------- top-k and sampling


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under ``order`` (Spark plans this as a per-partition top-k)."""
    return df.orderBy(*order).limit(k)


def seeded_hash(key: str | Column, seed: int) -> Column:
    """A reproducible pseudo-random order for sampling by key."""
    return F.xxhash64(F.lit(seed), F.col(key) if isinstance(key, str) else key)


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash of the key."""
    h = seeded_hash(key, seed)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def sample_stratified(df: DataFrame, key: str, stratum: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly floor(n * N_k / N) rows from each stratum (all rows if fewer), by seeded hash.

    The order inside a stratum comes from rank offsets over the hash, so a
    large stratum is not sorted in one task.
    """
    sizes = df.groupBy(stratum).agg(F.count("*").alias("_nk"))
    total = sizes.agg(F.sum("_nk").alias("_N"))
    quota = sizes.crossJoin(total).select(stratum, F.floor(F.lit(n) * F.col("_nk") / F.col("_N")).cast("bigint").alias("_quota"))
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    ranked = percentile_rank(hashed.withColumn("_hk", F.struct("_h", key)), stratum, "_hk", out="_pr")
    ranked = ranked.join(sizes, stratum).withColumn("_r", F.round(F.col("_pr") * F.col("_nk") / 100.0))
    return ranked.join(F.broadcast(quota), stratum).filter(F.col("_r") <= F.col("_quota")).drop("_h", "_hk", "_pr", "_nk", "_r", "_quota")


# ---------------------------------------------------------------- set operations


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all by name; absent columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def compare_keys(a: DataFrame, b: DataFrame, key_a: str, key_b: str | None = None) -> DataFrame:
    """One row: keys in both tables, only in the first, only in the second."""
    key_b = key_b or key_a
    ka = a.select(F.col(key_a).alias("_k")).distinct().withColumn("_a", F.lit(1))
    kb = b.select(F.col(key_b).alias("_k")).distinct().withColumn("_b", F.lit(1))
    j = ka.join(kb, "_k", "full")
    return j.agg(
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("n_ambos"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("solo_a"),
        F.count_if(F.col("_a").isNull() & F.col("_b").isNotNull()).alias("solo_b"),
    )


# ---------------------------------------------------------------- projections and small compositions


def conform(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    keep_prefixes: Sequence[str] = (),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep columns by name or prefix (in input order), drop, rename, and attach labels as column metadata."""
    cols = df.columns
    if keep is not None or keep_prefixes:
        wanted = set(keep or ())
        cols = [c for c in cols if c in wanted or any(c.startswith(p) for p in keep_prefixes)]
    cols = [c for c in cols if c not in set(drop)]
    out = df.select(*cols)
    if rename:
        out = out.withColumnsRenamed({a: b for a, b in rename.items() if a in out.columns})
    for c, text in (labels or {}).items():
        if c in out.columns:
            out = out.withMetadata(c, {"label": text})
    return out


def filter_codes(df: DataFrame, col: str, values: Sequence = (), prefixes: Sequence[str] = (), negate: bool = False) -> DataFrame:
    """Keep (or with ``negate`` drop) rows whose code is in ``values`` or starts with a prefix; null never matches."""
    cond = F.lit(False)
    if values:
        cond = cond | F.col(col).isin(*values)
    for p in prefixes:
        cond = cond | F.col(col).startswith(p)
    cond = F.coalesce(cond, F.lit(False))
    return df.filter(~cond if negate else cond)


def fill_missing(df: DataFrame, cols: Sequence[str], value, where: Column | None = None, skip_absent: bool = True) -> DataFrame:
    """Replace nulls in ``cols`` by ``value``, only on rows where ``where`` holds when given."""
    fills = {}
    for c in cols:
        if c not in df.columns:
            if skip_absent:
                continue
            raise ValueError(f"no column {c}")
        filled = F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType))
        fills[c] = filled if where is None else F.when(where, filled).otherwise(F.col(c))
    return df.withColumns(fills)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct combinations of ``cols``."""
    return (df.select(*cols) if cols else df).distinct()


def summarize_by(df: DataFrame, keys: Sequence[str], stats: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Grouped statistics in one pass: {out: (stat, column)} with stat in
    sum, sum0 (0 for an all-null group), mean, sd, count, min, max, median, first (value at the least order of the group rows).
    """
    makers = {
        "sum": F.sum, "mean": F.avg, "sd": F.stddev_samp, "count": F.count, "min": F.min, "max": F.max, "median": F.median,
    }
    aggs = []
    for out, (stat, c) in stats.items():
        if stat == "sum0":
            aggs.append(F.coalesce(F.sum(c), F.lit(0)).alias(out))
        elif stat == "first":
            aggs.append(F.min_by(F.col(c), F.struct(*[F.col(x) for x in df.columns if x not in keys])).alias(out))
        else:
            aggs.append(makers[stat](c).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def sum_by_category(df: DataFrame, keys: Sequence[str], category: str, value: str, categories: Sequence, shares: bool = True) -> DataFrame:
    """One total column per listed category (``{value}_{category}``) and, with ``shares``, each one's share of the row total."""
    cols = [F.coalesce(F.sum(F.when(F.col(category) == c, F.col(value))), F.lit(0.0)).alias(f"{value}_{c}") for c in categories]
    g = df.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(f"{value}_total"), *cols)
    if shares:
        g = g.withColumns(
            {f"share_{value}_{c}": F.when(F.col(f"{value}_total") > 0, F.col(f"{value}_{c}") / F.col(f"{value}_total")) for c in categories}
        )
    return g


def first_last(df: DataFrame, key: str, period: str, cols: Sequence[str]) -> DataFrame:
    """Per key: values in the first and the last period (averaged over ties) and last minus first."""
    span = df.groupBy(key).agg(F.min(period).alias("_p0"), F.max(period).alias("_p1"))
    d = df.join(span, key)
    aggs = []
    for c in cols:
        aggs += [
            F.avg(F.when(F.col(period) == F.col("_p0"), F.col(c))).alias(f"{c}_primero"),
            F.avg(F.when(F.col(period) == F.col("_p1"), F.col(c))).alias(f"{c}_ultimo"),
        ]
    g = d.groupBy(key).agg(*aggs)
    return g.withColumns({f"{c}_tendencia": F.col(f"{c}_ultimo") - F.col(f"{c}_primero") for c in cols})


def repair_with_median(df: DataFrame, value: str, keys: Sequence[str], is_bad: Column, out: str | None = None) -> DataFrame:
    """Replace flagged values by the median of the group's unflagged values.

    The original stays in ``{value}_orig``; ``{value}_sin_donante`` marks
    flagged rows whose group has no unflagged value (they keep the original).
    """
    out = out or value
    bad = F.coalesce(is_bad, F.lit(False))
    marked = df.withColumn("_bad", bad)
    med = marked.groupBy(*keys).agg(F.median(F.when(~F.col("_bad"), F.col(value))).alias("_med"))
    j = marked.join(med, list(keys), "left")
    return j.withColumns(
        {
            f"{value}_orig": F.col(value),
            out: F.when(F.col("_bad") & F.col("_med").isNotNull(), F.col("_med")).otherwise(F.col(value)),
            f"{value}_sin_donante": (F.col("_bad") & F.col("_med").isNull()).cast("int"),
        }
    ).drop("_bad", "_med")


def resolve_parties(
    edges: DataFrame, source: str, target: str, registry: DataFrame, registry_key: str, cohort: DataFrame | None = None, cohort_key: str = "ID0"
) -> DataFrame:
    """Keep edges whose source is registered; mark whether the target is registered and whether either end is a cohort member."""
    reg = registry.select(F.col(registry_key).alias("_r")).distinct()
    out = edges.join(reg.withColumnRenamed("_r", source), source, "left_semi")
    out = out.join(reg.select(F.col("_r").alias(target), F.lit(1).alias(f"{target}_registrado")), target, "left")
    out = out.withColumn(f"{target}_registrado", F.coalesce(F.col(f"{target}_registrado"), F.lit(0)))
    if cohort is not None:
        members = cohort.select(F.col(cohort_key).alias("_m")).distinct()
        for end in (source, target):
            out = out.join(members.select(F.col("_m").alias(end), F.lit(1).alias(f"{end}_cohorte")), end, "left")
            out = out.withColumn(f"{end}_cohorte", F.coalesce(F.col(f"{end}_cohorte"), F.lit(0)))
    return out
