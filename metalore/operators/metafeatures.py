"""Closed-form meta-features, computed for all datasets in one plan.

Every measure is an aggregate keyed by ``dataset_id`` (and by column or class
where the measure is per column or per class), so thousands of datasets are
profiled together and a large dataset is spread over many tasks.  Measures
with one value per column are summarised per dataset as ``<name>.mean`` and
``<name>.sd`` (sample deviation), and every result is long:
``dataset_id, measure, value``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metalore.functions.numeric import finite, mean_of
from metalore.operators.columns import COL_KEY, numeric_feature_columns
from metalore.operators.profile_inputs import ProfileInputs, class_sort_key
from metalore.operators.quantiles import exact_quantiles
from metalore.operators.ranks import ranks_within_groups
from metalore.session import written

COL = ["dataset_id", "column_name"]


def _long(df: DataFrame, names: list[str]) -> DataFrame:
    """Wide measure columns -> ``dataset_id, measure, value``."""
    return df.select("dataset_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(f"`{n}`").cast("double").alias("value")) for n in names
    ])).alias("_m")).select("dataset_id", "_m.measure", "_m.value")


def _complete(datasets: DataFrame, long: DataFrame, names: list[str]) -> DataFrame:
    """One row per dataset and measure name, NULL where the measure has no value."""
    grid = datasets.select("dataset_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("measure"))
    return grid.join(long, ["dataset_id", "measure"], "left").select("dataset_id", "measure", "value")


def summarise_columns(per_column: DataFrame, names: list[str], datasets: DataFrame) -> DataFrame:
    """Per-column measures -> ``<name>.mean`` and ``<name>.sd`` per dataset."""
    aggs = []
    for n in names:
        aggs += [F.avg(F.col(n)).alias(f"{n}.mean"), F.stddev_samp(F.col(n)).alias(f"{n}.sd")]
    wide = per_column.groupBy("dataset_id").agg(*aggs)
    out_names = [f"{n}.{s}" for n in names for s in ("mean", "sd")]
    return _complete(datasets, _long(wide, out_names), out_names)


# ---------------------------------------------------------------- general

GENERAL_NAMES = ["nr_inst", "nr_attr", "nr_num", "nr_cat", "nr_bin", "nr_class", "attr_to_inst",
                 "inst_to_attr", "cat_to_num", "num_to_cat", "freq_class.mean", "freq_class.sd"]


def mf_general(inp: ProfileInputs, cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Sizes, attribute kinds, class count and ratios of each dataset."""
    attrs = columns.where(~F.col("is_target")).select(
        "dataset_id", "column_name", "data_type",
        ((F.col("data_type") == "numeric") & ~F.col("is_categorical")).alias("_num"),
        F.col("is_categorical").alias("_cat"),
    )
    counts = attrs.groupBy("dataset_id").agg(
        F.count(F.when(F.col("_num"), 1)).alias("nr_num"), F.count(F.when(F.col("_cat"), 1)).alias("nr_cat")
    )
    kept = attrs.where(F.col("_num") | F.col("_cat"))
    vals = cells.join(kept, COL_KEY, "inner").join(inp.instances.select("dataset_id", "row_id"),
                                                  ["dataset_id", "row_id"], "left_semi")
    value = F.when(F.col("data_type") == "numeric", finite(F.col("num_value")).cast("string")).otherwise(
        F.col("str_value"))
    distinct_vals = vals.groupBy(*COL).agg(F.count_distinct(value).alias("_u"))
    nr_bin = distinct_vals.groupBy("dataset_id").agg(F.count(F.when(F.col("_u") == 2, 1)).alias("nr_bin"))
    n_inst = inp.instances.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("nr_inst"))
    per_class = inp.instances.where(F.col("is_class")).groupBy("dataset_id", "label_text").agg(
        F.count(F.lit(1)).alias("_n"))
    shares = per_class.join(n_inst, "dataset_id").withColumn("_p", F.col("_n") / F.col("nr_inst"))
    classes = shares.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("nr_class"), F.avg("_p").alias("freq_class.mean"),
        F.stddev_samp("_p").alias("freq_class.sd"),
    )
    w = (inp.datasets.join(counts, "dataset_id", "left").join(nr_bin, "dataset_id", "left")
         .join(n_inst, "dataset_id", "left").join(classes, "dataset_id", "left"))
    zero = F.lit(0).cast("bigint")
    w = w.select(
        "dataset_id",
        F.coalesce("nr_inst", zero).alias("nr_inst"),
        F.coalesce("nr_num", zero).alias("nr_num"),
        F.coalesce("nr_cat", zero).alias("nr_cat"),
        F.coalesce("nr_bin", zero).alias("nr_bin"),
        "nr_class", "`freq_class.mean`", "`freq_class.sd`",
    ).withColumn("nr_attr", F.col("nr_num") + F.col("nr_cat"))

    def dbl(c: str) -> Column:
        return F.col(c).cast("double")

    w = w.select(
        "*",
        F.try_divide(dbl("nr_attr"), dbl("nr_inst")).alias("attr_to_inst"),
        F.try_divide(dbl("nr_inst"), dbl("nr_attr")).alias("inst_to_attr"),
        F.try_divide(dbl("nr_cat"), dbl("nr_num")).alias("cat_to_num"),
        F.try_divide(dbl("nr_num"), dbl("nr_cat")).alias("num_to_cat"),
    )
    return _long(w, GENERAL_NAMES)


# ---------------------------------------------------------------- class balance

BALANCE_NAMES = ["c1", "c2", "nre", "sc"]


def class_sizes(inp: ProfileInputs) -> DataFrame:
    return inp.classes.groupBy("dataset_id", "cls", "is_class").agg(F.count(F.lit(1)).alias("n_i"))


def mf_class_balance(inp: ProfileInputs) -> DataFrame:
    """Normalised class entropy (c1), imbalance ratio (c2), relative entropy (nre)
    and the number of classes under 15 instances (sc)."""
    sizes = class_sizes(inp)
    n = sizes.groupBy("dataset_id").agg(F.sum("n_i").alias("_n"), F.count(F.lit(1)).alias("_c"))
    s = sizes.join(n, "dataset_id").withColumn("_p", F.col("n_i") / F.col("_n"))
    agg = s.groupBy("dataset_id").agg(
        F.first("_n").alias("_n"), F.first("_c").alias("_c"),
        (-F.sum(F.col("_p") * F.ln(F.col("_p")))).alias("_h"),
        F.sum(F.try_divide(F.col("n_i").cast("double"), (F.col("_n") - F.col("n_i")).cast("double"))).alias("_r"),
        F.count(F.when(F.col("n_i") < 15, 1)).alias("sc"),
    )
    c = F.col("_c").cast("double")
    ir = (c - 1) / c * F.col("_r")
    w = agg.select(
        "dataset_id",
        F.when(F.col("_c") > 1, F.col("_h") / F.ln(c)).alias("c1"),
        F.when(F.col("_c") > 1, F.lit(1.0) - F.try_divide(F.lit(1.0), ir)).alias("c2"),
        F.when(F.col("_c") > 1, F.col("_h") / F.lit(math.log(2.0))).otherwise(F.lit(0.0)).alias("nre"),
        F.col("sc").cast("double").alias("sc"),
    )
    return _complete(inp.datasets, _long(w, BALANCE_NAMES), BALANCE_NAMES)


# ---------------------------------------------------------------- per-column statistics

MOMENT_NAMES = ["mean", "sd", "var", "min", "max", "range", "skewness", "kurtosis"]


def column_moments(features: DataFrame) -> DataFrame:
    """Per column: n, mean, sample sd and variance, extremes, and the shape
    statistics m3/s^3 and m4/s^4 - 3 with ``s`` the sample deviation."""
    g = features.groupBy(*COL).agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"),
        F.var_samp("x").alias("var"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.skewness("x").alias("_g1"), F.kurtosis("x").alias("_g2"),
    )
    n = F.col("n").cast("double")
    ratio = (n - 1) / n
    ok = F.col("sd") > 0
    return g.select(
        *COL, "n", "mean", "sd", "var", "min", "max", (F.col("max") - F.col("min")).alias("range"),
        F.when(ok, F.col("_g1") * F.pow(ratio, 1.5)).alias("skewness"),
        F.when(ok, (F.col("_g2") + 3) * ratio * ratio - 3).alias("kurtosis"),
    )


def mf_moments(inp: ProfileInputs) -> DataFrame:
    return summarise_columns(column_moments(inp.features), MOMENT_NAMES, inp.datasets)


QUANTILE_NAMES = ["median", "iq_range", "mad", "t_mean"]


def column_quantiles(features: DataFrame) -> DataFrame:
    """Per column: quartiles (position (n-1)q, linear interpolation), n, min, max."""
    counts = features.groupBy(*COL).agg(
        F.count("x").alias("n"), F.min("x").alias("min"), F.max("x").alias("max"))
    qs = exact_quantiles(features, COL, "x", [0.25, 0.5, 0.75]).select(
        *COL, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    return counts.join(qs, COL, "left").select(*COL, "n", "min", "max", "q1", "median", "q3")


def trimmed_means(features: DataFrame, share: float = 0.2) -> DataFrame:
    """Mean after removing the floor(share*n) smallest and largest values of each column."""
    r = ranks_within_groups(features.select(*COL, "row_id", "x"), COL, ["x", "row_id"])
    cut = F.floor(F.col("_size") * F.lit(share))
    return r.where((F.col("_rank") > cut) & (F.col("_rank") <= F.col("_size") - cut)).groupBy(*COL).agg(
        F.avg("x").alias("t_mean"))


def mf_quantiles(inp: ProfileInputs) -> DataFrame:
    q = written(column_quantiles(inp.features))
    dev = inp.features.join(q.select(*COL, "median"), COL).select(*COL, F.abs(F.col("x") - F.col("median")).alias("d"))
    mad = exact_quantiles(dev, COL, "d", [0.5]).select(*COL, (F.lit(1.4826) * F.col("q0")).alias("mad"))
    per_col = (q.select(*COL, "median", (F.col("q3") - F.col("q1")).alias("iq_range"))
               .join(mad, COL, "left").join(trimmed_means(inp.features), COL, "left"))
    return summarise_columns(per_col, QUANTILE_NAMES, inp.datasets)


def mf_means(inp: ProfileInputs) -> DataFrame:
    """Geometric and harmonic means of positive columns."""
    g = inp.features.groupBy(*COL).agg(
        F.count("x").alias("n"), F.min("x").alias("mn"),
        F.sum(F.when(F.col("x") > 0, F.ln(F.col("x")))).alias("sl"),
        F.sum(F.when(F.col("x") > 0, F.lit(1.0) / F.col("x"))).alias("si"),
    )
    per_col = g.select(
        *COL,
        F.when(F.col("mn") > 0, F.exp(F.col("sl") / F.col("n"))).when(F.col("mn") == 0, F.lit(0.0)).alias("g_mean"),
        F.when(F.col("mn") > 0, F.col("n") / F.col("si")).alias("h_mean"),
    )
    return summarise_columns(per_col, ["g_mean", "h_mean"], inp.datasets)


def mf_sparsity(inp: ProfileInputs) -> DataFrame:
    g = inp.features.groupBy(*COL).agg(F.count("x").alias("n"), F.count_distinct("x").alias("u"))
    n = F.col("n").cast("double")
    per_col = g.select(*COL, F.when(F.col("n") > 1, (n / F.col("u") - 1) / (n - 1)).alias("sparsity"))
    return summarise_columns(per_col, ["sparsity"], inp.datasets)


def mf_outliers(inp: ProfileInputs) -> DataFrame:
    """Number of columns with a value beyond 1.5 IQR outside the quartiles."""
    q = column_quantiles(inp.features)
    iqr = F.col("q3") - F.col("q1")
    flag = (F.col("min") < F.col("q1") - 1.5 * iqr) | (F.col("max") > F.col("q3") + 1.5 * iqr)
    per_ds = q.groupBy("dataset_id").agg(F.count(F.when(flag, 1)).alias("nr_outliers"))
    return inp.datasets.join(per_ds, "dataset_id", "left").select(
        "dataset_id", F.coalesce(F.col("nr_outliers"), F.lit(0)).cast("bigint").alias("nr_outliers"))


def normality_pvalues(features: DataFrame) -> DataFrame:
    """Per column: ``n`` and the D'Agostino-Pearson omnibus p-value ``p_norm``.

    The test combines the transformed sample skewness (D'Agostino 1970) and
    kurtosis (Anscombe & Glynn 1983) into K^2, chi-squared with two degrees of
    freedom, so ``p = exp(-K^2 / 2)``.  It needs only the column's first four
    moments, which Spark aggregates partially on every task; no column is
    sorted or gathered.  Columns with fewer than 8 values or no spread get a
    NULL p-value (the test is undefined there).
    """
    g = features.groupBy(*COL).agg(
        F.count("x").alias("n"), F.skewness("x").alias("g1"), F.kurtosis("x").alias("g2"), F.stddev_pop("x").alias("s"))
    # NULL below the least size, where the formulas divide by zero.
    n = F.when(F.col("n") >= 8, F.col("n").cast("double"))
    # skewness part
    y0 = F.col("g1") * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    delta = 1 / F.sqrt(0.5 * F.ln(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    y = F.when(y0 == 0, F.lit(1.0)).otherwise(y0) / alpha
    z_skew = delta * F.ln(y + F.sqrt(y * y + 1))
    # kurtosis part (Pearson kurtosis b2 = g2 + 3)
    e = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    xk = (F.col("g2") + 3 - e) / F.sqrt(var_b2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1 + 4.0 / (sb1 * sb1)))
    denom = 1 + xk * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), F.lit(1.0 / 3.0))
    z_kurt = (1 - 2 / (9.0 * a) - term2) / F.sqrt(2 / (9.0 * a))
    k2 = z_skew * z_skew + z_kurt * z_kurt
    ok = (F.col("n") >= 8) & (F.col("s") > 0) & (denom != 0)
    return g.select(*COL, "n", F.when(ok, F.exp(-k2 / 2)).alias("p_norm"))


def mf_normality(inp: ProfileInputs, level: float = 0.05) -> DataFrame:
    """Number of numeric columns whose normality is not rejected at ``level``."""
    p = normality_pvalues(inp.features)
    per_ds = p.groupBy("dataset_id").agg(F.count(F.when(F.col("p_norm") > level, 1)).alias("nr_norm"))
    return inp.datasets.join(per_ds, "dataset_id", "left").select(
        "dataset_id", F.coalesce(F.col("nr_norm"), F.lit(0)).cast("bigint").alias("nr_norm"))


# ---------------------------------------------------------------- class geometry

def class_centroids(inp: ProfileInputs) -> DataFrame:
    """``dataset_id, cls, column_name, m`` (class mean) and ``n_k``."""
    fx = inp.features.join(inp.classes, ["dataset_id", "row_id"])
    return written(fx.groupBy("dataset_id", "cls", "column_name").agg(mean_of("x").alias("m"), F.count("x").alias("n_k")))


def mf_gravity(inp: ProfileInputs) -> DataFrame:
    """Distance between the centroids of the largest and the smallest class."""
    sizes = class_sizes(inp).withColumn("_key", class_sort_key(F.col("cls"), F.col("is_class")))
    ext = sizes.groupBy("dataset_id").agg(
        F.min(F.struct((-F.col("n_i")).alias("a"), F.col("_key").alias("b"), F.col("cls").alias("c"))).alias("_big"),
        F.min(F.struct(F.col("n_i").alias("a"), F.col("_key").alias("b"), F.col("cls").alias("c"))).alias("_small"),
        F.count(F.lit(1)).alias("_c"),
    ).select("dataset_id", F.col("_big.c").alias("big"), F.col("_small.c").alias("small"), "_c")
    cent = class_centroids(inp)
    big = cent.join(ext, (cent.dataset_id == ext.dataset_id) & (cent.cls == ext.big)).select(
        cent.dataset_id, "column_name", F.col("m").alias("mb"))
    small = cent.join(ext, (cent.dataset_id == ext.dataset_id) & (cent.cls == ext.small)).select(
        cent.dataset_id, "column_name", F.col("m").alias("ms"))
    d = big.join(small, ["dataset_id", "column_name"]).groupBy("dataset_id").agg(
        F.sqrt(F.sum((F.col("mb") - F.col("ms")) ** 2)).alias("_g"))
    out = inp.datasets.join(ext, "dataset_id", "left").join(d, "dataset_id", "left")
    return out.select("dataset_id", F.when(F.col("_c") > 1, F.coalesce(F.col("_g"), F.lit(0.0))).alias("gravity"))


def mf_cluster_centroid(inp: ProfileInputs) -> DataFrame:
    """Calinski-Harabasz (ch) and Davies-Bouldin (vdb) indices with classes as clusters."""
    cent = class_centroids(inp)
    overall = inp.features.groupBy("dataset_id", "column_name").agg(mean_of("x").alias("mu"))
    sizes = class_sizes(inp)
    nc = sizes.groupBy("dataset_id").agg(F.sum("n_i").alias("n"), F.count(F.lit(1)).alias("c"))
    b = (cent.join(overall, ["dataset_id", "column_name"])
         .groupBy("dataset_id", "cls").agg(F.sum((F.col("m") - F.col("mu")) ** 2).alias("_d2"), F.first("n_k").alias("n_k"))
         .groupBy("dataset_id").agg(F.sum(F.col("n_k") * F.col("_d2")).alias("B")))
    fx = inp.features.join(inp.classes.select("dataset_id", "row_id", "cls"), ["dataset_id", "row_id"])
    dist = (fx.join(cent, ["dataset_id", "cls", "column_name"])
            .groupBy("dataset_id", "cls", "row_id").agg(F.sum((F.col("x") - F.col("m")) ** 2).alias("_e2")))
    spread = written(dist.groupBy("dataset_id", "cls").agg(F.sum("_e2").alias("_w"), F.avg(F.sqrt("_e2")).alias("s_k")))
    wsum = spread.groupBy("dataset_id").agg(F.sum("_w").alias("W"))
    c1 = cent.select("dataset_id", F.col("cls").alias("k"), "column_name", F.col("m").alias("m1"))
    c2 = cent.select("dataset_id", F.col("cls").alias("j"), "column_name", F.col("m").alias("m2"))
    sep = (c1.join(c2, ["dataset_id", "column_name"]).where(F.col("k") != F.col("j"))
           .groupBy("dataset_id", "k", "j").agg(F.sqrt(F.sum((F.col("m1") - F.col("m2")) ** 2)).alias("_dkj")))
    sk = spread.select("dataset_id", F.col("cls").alias("k"), F.col("s_k").alias("sk"))
    sj = spread.select("dataset_id", F.col("cls").alias("j"), F.col("s_k").alias("sj"))
    ratio = (sep.where(F.col("_dkj") > 0).join(sk, ["dataset_id", "k"]).join(sj, ["dataset_id", "j"])
             .groupBy("dataset_id", "k").agg(F.max((F.col("sk") + F.col("sj")) / F.col("_dkj")).alias("_r")))
    vdb = ratio.groupBy("dataset_id").agg(F.avg("_r").alias("_vdb"))
    w = (inp.datasets.join(nc, "dataset_id", "left").join(b, "dataset_id", "left")
         .join(wsum, "dataset_id", "left").join(vdb, "dataset_id", "left"))
    ch = F.when((F.col("c") >= 2) & (F.col("W") > 0) & (F.col("n") > F.col("c")),
                (F.col("B") / (F.col("c") - 1)) / (F.col("W") / (F.col("n") - F.col("c"))))
    out = w.select("dataset_id", ch.alias("ch"), F.when(F.col("c") >= 2, F.col("_vdb")).alias("vdb"))
    return _long(out, ["ch", "vdb"])


def attr_to_inst(inp: ProfileInputs, columns: DataFrame) -> DataFrame:
    """``attr_to_inst`` of mf_general alone: kept attributes over labelled instances,
    from column and instance counts (no pass over the cells' values)."""
    kept = ~F.col("is_target") & (((F.col("data_type") == "numeric") & ~F.col("is_categorical"))
                                  | F.col("is_categorical"))
    attrs = columns.groupBy("dataset_id").agg(F.count(F.when(kept, 1)).alias("_a"))
    n = inp.instances.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    w = inp.datasets.join(attrs, "dataset_id", "left").join(n, "dataset_id", "left")
    return w.select("dataset_id", F.lit("attr_to_inst").alias("measure"), F.try_divide(
        F.coalesce(F.col("_a"), F.lit(0)).cast("double"), F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    ).alias("value"))


def closed_form_vector_measures(inp: ProfileInputs, cells: DataFrame, columns: DataFrame) -> DataFrame:
    """The seven measures of the closed-form distance vector, long."""
    gen = attr_to_inst(inp, columns)
    bal = mf_class_balance(inp).where(F.col("measure").isin("c1", "c2"))
    mom = mf_moments(inp).where(F.col("measure").isin("skewness.mean", "skewness.sd", "kurtosis.mean",
                                                      "kurtosis.sd"))
    return gen.unionByName(bal).unionByName(mom)


def numeric_feature_count(columns: DataFrame) -> DataFrame:
    return numeric_feature_columns(columns).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("d"))


# ---------------------------------------------------------------- information theory

INFO_THEORY_NAMES = ["class_ent", "attr_ent.mean", "attr_ent.sd", "joint_ent.mean", "joint_ent.sd",
                     "mut_inf.mean", "mut_inf.sd", "class_conc.mean", "class_conc.sd", "attr_conc.mean",
                     "attr_conc.sd", "eq_num_attr", "ns_ratio"]


def categorical_values(cells: DataFrame, columns: DataFrame, instances: DataFrame) -> DataFrame:
    """``dataset_id, row_id, column_name, v``: values of categorical feature columns of
    labelled instances, exactly as stored; a missing value is the level 'missing'."""
    cat = columns.where(~F.col("is_target") & F.col("is_categorical")).select(*COL_KEY, "data_type")
    value = F.when(F.col("data_type") == "numeric", finite(F.col("num_value")).cast("string")).otherwise(
        F.col("str_value"))
    j = cells.join(cat, COL_KEY).join(instances.select("dataset_id", "row_id"), ["dataset_id", "row_id"],
                                      "left_semi")
    return j.select("dataset_id", "row_id", "column_name", F.coalesce(value, F.lit("missing")).alias("v"))


def binned_values(features: DataFrame, bins: int = 10) -> DataFrame:
    """``dataset_id, row_id, column_name, v``: numeric features in ``bins`` bins of equal
    frequency; equal values share a bin."""
    cuts = written(exact_quantiles(features, COL_KEY, "x", [i / bins for i in range(1, bins)]))
    above = sum((F.col("x") > F.col(f"q{i}")).cast("int") for i in range(bins - 1))
    return features.join(cuts, COL_KEY).select("dataset_id", "row_id", "column_name", above.cast("string").alias("v"))


def mf_info_theory(inp: ProfileInputs, cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Entropies (base 2) of the class, of each attribute (numeric ones in bins of equal
    frequency) and of both jointly, their mutual information, Goodman-Kruskal concentrations in both
    directions, and the ratios eq_num_attr = H(class) / mean MI and
    ns_ratio = (mean H(attr) - mean MI) / mean MI.

    Every quantity is an aggregate over value and (value, class) counts, keyed
    by dataset and column, so no instance data is gathered in one place."""
    log2 = math.log(2.0)
    row_class = inp.classes.select("dataset_id", "row_id", "cls")
    categorical, numeric = (v.join(row_class, ["dataset_id", "row_id"]).select(*COL_KEY, "v", "cls") for v in (
        categorical_values(cells, columns, inp.instances), binned_values(inp.features)))
    n = inp.classes.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_n"))
    cls = inp.classes.groupBy("dataset_id", "cls").agg(F.count(F.lit(1)).alias("_nc")).join(n, "dataset_id")
    cls = cls.withColumn("_pc", F.col("_nc") / F.col("_n"))
    class_stats = cls.groupBy("dataset_id").agg(
        (-F.sum(F.col("_pc") * F.ln("_pc")) / log2).alias("class_ent"),
        F.sum(F.col("_pc") * F.col("_pc")).alias("_sc2"))

    # All that follows needs only these counts, so the values are joined and counted once.
    joint = written(categorical.unionByName(numeric).groupBy(*COL_KEY, "v", "cls").agg(F.count(F.lit(1)).alias("_nvc")))
    joint = (joint.join(n, "dataset_id")
             .join(cls.select("dataset_id", "cls", "_pc"), ["dataset_id", "cls"])
             .withColumn("_pvc", F.col("_nvc") / F.col("_n")))
    pv = joint.groupBy(*COL_KEY, "v").agg(F.sum("_pvc").alias("_pv"))
    joint = joint.join(pv, COL_KEY + ["v"])
    per_col = joint.groupBy(*COL_KEY).agg(
        (-F.sum(F.col("_pvc") * F.ln("_pvc")) / log2).alias("joint_ent"),
        F.sum(F.col("_pvc") * F.col("_pvc") / F.col("_pv")).alias("_s_given_v"),
        F.sum(F.col("_pvc") * F.col("_pvc") / F.col("_pc")).alias("_s_given_c"))
    attr = pv.groupBy(*COL_KEY).agg((-F.sum(F.col("_pv") * F.ln("_pv")) / log2).alias("attr_ent"),
                                    F.sum(F.col("_pv") * F.col("_pv")).alias("_sv2"))
    per_col = per_col.join(attr, COL_KEY).join(class_stats, "dataset_id").select(
        *COL_KEY, "joint_ent", "attr_ent",
        (F.col("attr_ent") + F.col("class_ent") - F.col("joint_ent")).alias("mut_inf"),
        F.when(F.col("_sc2") < 1, (F.col("_s_given_v") - F.col("_sc2")) / (1 - F.col("_sc2"))).alias("class_conc"),
        F.when(F.col("_sv2") < 1, (F.col("_s_given_c") - F.col("_sv2")) / (1 - F.col("_sv2"))).alias("attr_conc"))
    summary = per_col.groupBy("dataset_id").agg(
        *[F.avg(c).alias(f"{c}.mean") for c in ("attr_ent", "joint_ent", "mut_inf", "class_conc", "attr_conc")],
        *[F.stddev_samp(c).alias(f"{c}.sd") for c in ("attr_ent", "joint_ent", "mut_inf", "class_conc", "attr_conc")])
    w = inp.datasets.join(class_stats, "dataset_id", "left").join(summary, "dataset_id", "left")
    mi = F.col("`mut_inf.mean`")
    w = w.select("*", F.when(mi > 0, F.col("class_ent") / mi).alias("eq_num_attr"),
                 F.when(mi > 0, (F.col("`attr_ent.mean`") - mi) / mi).alias("ns_ratio"))
    return _long(w, INFO_THEORY_NAMES)
