"""Column roles, targets, numeric features and their imputation.

Stored datasets are kept as cells: one row per (dataset, instance, column).
That layout lets one plan handle thousands of datasets with different
schemas: per-column statistics are group-bys on ``(dataset_id, column_name)``
and per-instance vectors are group-bys on ``(dataset_id, row_id)``, so a single
large dataset is spread over many tasks rather than sitting in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.functions.numeric import finite
from metalore.operators.quantiles import exact_quantiles
from metalore.session import written

KEY = ["dataset_id", "row_id"]
COL_KEY = ["dataset_id", "column_name"]


def column_roles(columns: DataFrame) -> DataFrame:
    """Role of every stored column: target, categorical (the mask wins over the
    stored type), numeric or string; ``kept`` marks model features (free
    strings and the target never are)."""
    role = (
        F.when(F.col("is_target"), "target")
        .when(F.col("is_categorical"), "categorical")
        .when(F.col("data_type") == "numeric", "numeric")
        .otherwise("string")
    )
    return columns.select(
        "dataset_id", "column_name", "position", role.alias("role"),
        role.isin("categorical", "numeric").alias("kept"),
    )


def target_columns(columns: DataFrame) -> DataFrame:
    """One row per dataset: its target column and whether it is a class label."""
    return columns.where(F.col("is_target")).select(
        "dataset_id",
        F.col("column_name").alias("target_name"),
        (F.col("data_type") != "numeric").alias("is_class"),
    )


def numeric_feature_columns(columns: DataFrame) -> DataFrame:
    """Non-target columns stored as numbers and not flagged categorical."""
    return columns.where(
        ~F.col("is_target") & (F.col("data_type") == "numeric") & ~F.col("is_categorical")
    ).select("dataset_id", "column_name", "position")


def targets(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Every instance's target: ``label_text`` (class labels, exactly as stored) or
    ``label_value`` (numeric targets, NaN and infinities as NULL)."""
    t = target_columns(columns)
    joined = cells.join(
        t, (cells.dataset_id == t.dataset_id) & (cells.column_name == t.target_name), "inner"
    )
    return joined.select(
        cells.dataset_id.alias("dataset_id"), cells.row_id.alias("row_id"), t.is_class,
        F.when(t.is_class, cells.str_value).alias("label_text"),
        F.when(~t.is_class, finite(cells.num_value)).alias("label_value"),
    )


def labelled_instances(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Instances whose target is present (not NULL, NaN or infinite)."""
    t = targets(cells, columns)
    return t.where(F.when(t.is_class, t.label_text.isNotNull()).otherwise(t.label_value.isNotNull()))


def numeric_feature_cells(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Cells of numeric feature columns, ``x`` NULL when missing, NaN or infinite."""
    fc = numeric_feature_columns(columns)
    return cells.join(fc, COL_KEY, "inner").select(
        "dataset_id", "row_id", "column_name", "position", finite(F.col("num_value")).alias("x")
    )


def imputed_features(cells: DataFrame, columns: DataFrame, drop_unlabelled: bool = True,
                     instances: DataFrame | None = None) -> DataFrame:
    """Numeric feature cells with missing values replaced by the column median.

    Instances with a missing target are dropped first (when ``drop_unlabelled``);
    the median is taken over the remaining observed values (the mean of the two
    middle values for an even count); columns with no observed value are dropped.
    Output: ``dataset_id, row_id, column_name, position, x``.

    ``instances`` are the labelled instances, where they are known already.  The
    cells that remain are written once, so that however often the features are
    used, the stored cells are joined with their targets only here.
    """
    x = numeric_feature_cells(cells, columns)
    if drop_unlabelled:
        known = labelled_instances(cells, columns) if instances is None else instances
        x = x.join(known.select(*KEY), KEY, "left_semi")
    x = written(x)
    med = exact_quantiles(x, COL_KEY, "x", [0.5]).select(*COL_KEY, F.col("q0").alias("_median"))
    med = written(med.where(F.col("_median").isNotNull()))
    return x.join(med, COL_KEY, "inner").select(
        "dataset_id", "row_id", "column_name", "position",
        F.coalesce(F.col("x"), F.col("_median")).alias("x"),
    )


def feature_vectors(features: DataFrame) -> DataFrame:
    """Long feature cells -> one row per instance with values in position order."""
    return features.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("position", "x"))).alias("_cells")
    ).select(*KEY, F.transform("_cells", lambda c: c["x"]).alias("features"))


def dataset_points(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per stored instance: numeric feature vector (missing elements NULL,
    every row of a dataset the same length) and its label."""
    roles = columns.select(
        "dataset_id", "column_name", "position", "data_type",
        (~F.col("is_target") & (F.col("data_type") == "numeric") & ~F.col("is_categorical")).alias("_feat"),
        F.col("is_target").alias("_target"),
    )
    j = cells.join(roles, COL_KEY, "inner")
    return j.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.when(F.col("_feat"), F.struct("position", finite(F.col("num_value")).alias("x"))))).alias("_cells"),
        F.max(F.when(F.col("_target") & (F.col("data_type") != "numeric"), F.col("str_value"))).alias("label_text"),
        F.max(F.when(F.col("_target") & (F.col("data_type") == "numeric"), finite(F.col("num_value")))).alias("label_value"),
    ).select(*KEY, F.transform("_cells", lambda c: c["x"]).alias("features"), "label_text", "label_value")


def impute_numeric(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Mean and median fill values of each numeric feature column, over all of its
    cells, and how many cells each fills."""
    x = numeric_feature_cells(cells, columns)
    stats = x.groupBy(*COL_KEY).agg(
        F.avg("x").alias("mean_fill"),
        F.count(F.when(F.col("x").isNull(), 1)).alias("n_missing"),
    ).join(exact_quantiles(x, COL_KEY, "x", [0.5]).select(*COL_KEY, F.col("q0").alias("median_fill")),
           COL_KEY, "left")
    return numeric_feature_columns(columns).join(stats, COL_KEY, "left").select(
        "dataset_id", "column_name", "mean_fill", "median_fill",
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
    )


def impute_target(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Fill missing targets: 'missing' for class labels, the median for numbers."""
    t = targets(cells, columns)
    med = exact_quantiles(t.where(~t.is_class), ["dataset_id"], "label_value", [0.5]).select(
        "dataset_id", F.col("q0").alias("_med"))
    j = t.join(med, "dataset_id", "left")
    filled_text = F.when(F.col("is_class"), F.coalesce(F.col("label_text"), F.lit("missing")))
    filled_value = F.when(~F.col("is_class"), F.coalesce(F.col("label_value"), F.col("_med")))
    imputed = F.when(F.col("is_class"), F.col("label_text").isNull()).otherwise(
        F.col("label_value").isNull() & F.col("_med").isNotNull()
    )
    return j.select("dataset_id", "row_id", filled_text.alias("label_text"),
                    filled_value.alias("label_value"), imputed.alias("imputed"))


def impute_categorical(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Nominal and string feature cells with NULL replaced by the level 'missing'."""
    cat = columns.where(~F.col("is_target") & F.col("data_type").isin("nominal", "string")).select(*COL_KEY)
    return cells.join(cat, COL_KEY, "inner").select(
        "dataset_id", "row_id", "column_name", F.coalesce(F.col("str_value"), F.lit("missing")).alias("value")
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the test suite compares each job with it.

COLUMN_ROLES_SQL = """
SELECT dataset_id, column_name, position,
       CASE WHEN is_target THEN 'target'
            WHEN is_categorical THEN 'categorical'
            WHEN data_type = 'numeric' THEN 'numeric'
            ELSE 'string' END AS role,
       (NOT is_target AND (is_categorical OR data_type = 'numeric')) AS kept
FROM dataset_columns
"""

IMPUTE_NUMERIC_SQL = """
WITH feature_columns AS (
    SELECT dataset_id, column_name FROM dataset_columns
    WHERE NOT is_target AND data_type = 'numeric' AND NOT is_categorical
)
SELECT f.dataset_id, f.column_name,
       avg(c.num_value) FILTER (WHERE isfinite(c.num_value)) AS mean_fill,
       median(c.num_value) FILTER (WHERE isfinite(c.num_value)) AS median_fill,
       count(c.row_id) FILTER (WHERE c.num_value IS NULL OR NOT isfinite(c.num_value)) AS n_missing
FROM feature_columns f
LEFT JOIN dataset_cells c ON c.dataset_id = f.dataset_id AND c.column_name = f.column_name
GROUP BY f.dataset_id, f.column_name
"""

IMPUTE_CATEGORICAL_SQL = """
SELECT c.dataset_id, c.row_id, c.column_name, coalesce(c.str_value, 'missing') AS value
FROM dataset_cells c
JOIN dataset_columns d ON c.dataset_id = d.dataset_id AND c.column_name = d.column_name
WHERE NOT d.is_target AND d.data_type IN ('nominal', 'string')
"""
