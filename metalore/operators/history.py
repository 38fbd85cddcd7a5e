"""Operators over the run history of the preprocessing search.

Runs arrive as appended records with printed step texts.  Every operator here
first makes equal steps compare equal (``canonical_slot``) and then works with
group-bys, which aggregate map-side before shuffling, so a dataset holding a
large share of the runs does not end up in one task.  "First recorded" always
means an explicit order on ``logged_at``: late appends are ordered by when they
were logged, not by where they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metalore.functions.numeric import is_finite
from metalore.functions.steps import canonical_slot, canonical_step, estimator_class

SLOTS = ["processor_1", "processor_2", "processor_3"]
RUN_KEY = ["dataset_id", "k", "algorithm"] + SLOTS
THRESHOLDS = [1, 2, 5, 10, 25]

# Estimator classes of the two baseline families the improvement model is trained for.
FAMILY_OF_CLASS = {
    "LogisticRegression": "linear",
    "LinearRegression": "linear",
    "RandomForestClassifier": "forest",
    "RandomForestRegressor": "forest",
}


def catalog_tasks(catalog: DataFrame) -> DataFrame:
    """``dataset_id, task``: classification when the catalog reports two or more
    classes, regression when it reports none, NULL otherwise."""
    task = F.when(F.col("n_classes") >= 2, "classification").when(F.col("n_classes") == 0, "regression")
    return catalog.select(F.col("did").alias("dataset_id"), task.alias("task"))


def canonical_runs(run_log: DataFrame) -> DataFrame:
    """Distinct records with canonical algorithm and slots (an empty slot is NULL)."""
    return run_log.distinct().select(
        "dataset_id", "k", canonical_step(F.col("algorithm")).alias("algorithm"),
        *[canonical_slot(F.col(s)).alias(s) for s in SLOTS],
        "score", "cpu_time", "logged_at",
    )


def _first_recorded(runs: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the earliest-logged run; ties go to the higher score (NaN lowest),
    then the higher cpu_time.  One aggregate, combined map-side."""
    order = F.struct(
        F.col("logged_at").alias("t"),
        (-F.col("score")).alias("ns"),
        (-F.col("cpu_time")).alias("nc"),
        F.col("score").alias("score"),
        F.col("cpu_time").alias("cpu_time"),
    )
    return runs.groupBy(*key).agg(F.min(order).alias("_m")).select(
        *key, F.col("_m.score").alias("score"), F.col("_m.cpu_time").alias("cpu_time"),
        F.col("_m.t").alias("logged_at"),
    )


def dedupe_runs(run_log: DataFrame) -> DataFrame:
    """The first recorded run of each dataset, threshold, estimator and step chain."""
    first = _first_recorded(canonical_runs(run_log), RUN_KEY)
    return first.select("dataset_id", "k", "algorithm", *SLOTS, "score", "cpu_time", "logged_at")


def _extreme_runs(run_log: DataFrame, col: str, highest: bool) -> DataFrame:
    runs = run_log.distinct()
    agg = F.max(col) if highest else F.min(col)
    best = runs.where(is_finite(F.col(col))).groupBy("dataset_id").agg(agg.alias("_best"))
    best = best.withColumnRenamed("_best", col)
    joined = runs.join(best, ["dataset_id", col], "inner")
    return joined.select("dataset_id", "algorithm", "k", *SLOTS, "score", "cpu_time", "logged_at")


def best_score_runs(run_log: DataFrame) -> DataFrame:
    """Every distinct run tied for its dataset's highest finite score."""
    return _extreme_runs(run_log, "score", highest=True)


def fastest_runs(run_log: DataFrame) -> DataFrame:
    """Every distinct run tied for its dataset's lowest finite CPU time."""
    return _extreme_runs(run_log, "cpu_time", highest=False)


def baselines(runs: DataFrame) -> DataFrame:
    """Per (dataset, k, estimator class) the earliest-logged baseline run (no step)
    with a finite score; ties take the higher score."""
    base = runs.where(F.col("processor_1").isNull() & F.col("processor_2").isNull()
                      & F.col("processor_3").isNull() & is_finite(F.col("score")))
    base = base.withColumn("estimator", estimator_class(F.col("algorithm")))
    order = F.struct(F.col("logged_at").alias("t"), (-F.col("score")).alias("ns"),
                     F.col("score").alias("s"), F.col("cpu_time").alias("c"))
    return base.groupBy("dataset_id", "k", "estimator").agg(F.min(order).alias("_b")).select(
        "dataset_id", "k", "estimator", F.col("_b.s").alias("baseline_score"),
        F.col("_b.c").alias("baseline_time"),
    )


def label_runs_against_baseline(run_log: DataFrame) -> DataFrame:
    """Each distinct non-baseline run with 0/1 flags: score at least the baseline's,
    CPU time at most the baseline's.  No baseline or a NaN score gives 0 and 0."""
    runs = canonical_runs(run_log)
    non_base = runs.where(F.col("processor_1").isNotNull() | F.col("processor_2").isNotNull()
                          | F.col("processor_3").isNotNull())
    first = _first_recorded(non_base, RUN_KEY).withColumn("estimator", estimator_class(F.col("algorithm")))
    j = first.join(baselines(runs), ["dataset_id", "k", "estimator"], "left")
    usable = F.col("baseline_score").isNotNull() & ~F.isnan(F.col("score"))
    score_diff = F.when(usable & (F.col("score") >= F.col("baseline_score")), 1).otherwise(0)
    time_diff = F.when(usable & (F.col("cpu_time") <= F.col("baseline_time")), 1).otherwise(0)
    return j.select(
        "dataset_id", "k", "algorithm", *SLOTS, "score", "cpu_time", "baseline_score", "baseline_time",
        score_diff.alias("score_diff"), time_diff.alias("time_diff"),
    )


def family_of(estimator: F.Column) -> F.Column:
    expr = None
    for cls, fam in FAMILY_OF_CLASS.items():
        expr = F.when(estimator == cls, fam) if expr is None else expr.when(estimator == cls, fam)
    return expr


def smoothed_mean(n: F.Column, m: F.Column, prior: F.Column) -> F.Column:
    """Blend of a level's mean with the prior: w*m + (1-w)*prior, w = 1/(1+exp(-(n-1)));
    a level seen once gets the prior."""
    w = F.lit(1.0) / (F.lit(1.0) + F.exp(-(n - F.lit(1))))
    return F.when(n <= 1, prior).otherwise(w * m + (F.lit(1.0) - w) * prior)


def family_labelled_runs(run_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Labelled runs of the linear and forest families on datasets with a task."""
    lab = label_runs_against_baseline(run_log)
    lab = lab.withColumn("family", family_of(estimator_class(F.col("algorithm")))).where(F.col("family").isNotNull())
    return lab.join(catalog_tasks(catalog).where(F.col("task").isNotNull()), "dataset_id", "inner")


def encode_run_steps(run_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Target encoding of each step per (task, family, slot) against ``score_diff``."""
    lab = family_labelled_runs(run_log, catalog)
    long = lab.select(
        "task", "family", "score_diff",
        F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("slot"), F.coalesce(F.col(s), F.lit("None")).alias("step"))
            for i, s in enumerate(SLOTS)
        ])).alias("_s"),
    ).select("task", "family", "score_diff", "_s.slot", "_s.step")
    prior = lab.groupBy("task", "family").agg(F.avg("score_diff").alias("_p"))
    levels = long.groupBy("task", "family", "slot", "step").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("score_diff").alias("_m")
    )
    return levels.join(prior, ["task", "family"], "inner").select(
        "task", "family", F.col("slot").cast("int").alias("slot"), "step", "n_runs",
        smoothed_mean(F.col("n_runs"), F.col("_m"), F.col("_p")).alias("encoded"),
    )


def category_codes(run_log: DataFrame) -> DataFrame:
    """Zero-based code of each distinct canonical estimator and step text, per slot
    column, in code-point order ('None' for an empty slot)."""
    cols = ["algorithm"] + SLOTS
    vals = run_log.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("slot"),
                 F.coalesce(canonical_step(F.col(c)) if c == "algorithm" else canonical_slot(F.col(c)),
                            F.lit("None")).alias("value"))
        for c in cols
    ])).alias("_v")).select("_v.slot", "_v.value").distinct()
    w = Window.partitionBy("slot").orderBy("value")
    return vals.select("slot", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def resume_pending_datasets(columns: DataFrame, run_log: DataFrame) -> DataFrame:
    """(dataset, threshold) pairs with no recorded run, so a restarted search only runs these."""
    datasets = columns.select("dataset_id").distinct()
    pairs = datasets.select("dataset_id", F.explode(F.array(*[F.lit(k) for k in THRESHOLDS])).alias("k"))
    done = run_log.select("dataset_id", "k").distinct()
    return pairs.join(done, ["dataset_id", "k"], "left_anti")


def select_catalog_datasets(catalog: DataFrame, cell_cap: float = 10_000_000) -> DataFrame:
    """First upload per name in ARFF format with a known feature count, under a cell cap."""
    arff = catalog.where(F.col("n_features").isNotNull() & (F.upper(F.col("format")) == "ARFF"))
    first = arff.groupBy("name").agg(F.min("did").alias("did"))
    kept = arff.join(first, ["name", "did"], "left_semi").where(
        (F.col("n_instances") * F.col("n_features")) < F.lit(cell_cap)
    )
    task = (F.when(F.col("n_classes") > 1, "classification")
            .when(F.col("n_classes") == 0, "regression").otherwise("clustering"))
    return kept.select("did", "name", "version", task.alias("task"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return; the test suite compares each job with it.

BEST_SCORE_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_log),
best AS (SELECT dataset_id, max(score) AS top FROM runs WHERE isfinite(score) GROUP BY dataset_id)
SELECT r.dataset_id, r.algorithm, r.k, r.processor_1, r.processor_2, r.processor_3,
       r.score, r.cpu_time, r.logged_at
FROM runs r JOIN best b ON r.dataset_id = b.dataset_id AND r.score = b.top
"""

FASTEST_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_log),
best AS (SELECT dataset_id, min(cpu_time) AS low FROM runs WHERE isfinite(cpu_time) GROUP BY dataset_id)
SELECT r.dataset_id, r.algorithm, r.k, r.processor_1, r.processor_2, r.processor_3,
       r.score, r.cpu_time, r.logged_at
FROM runs r JOIN best b ON r.dataset_id = b.dataset_id AND r.cpu_time = b.low
"""

SELECT_CATALOG_DATASETS_SQL = """
WITH arff AS (
    SELECT * FROM dataset_catalog WHERE n_features IS NOT NULL AND upper(format) = 'ARFF'
), first_upload AS (
    SELECT * FROM arff QUALIFY row_number() OVER (PARTITION BY name ORDER BY did) = 1
)
SELECT did, name, version,
       CASE WHEN n_classes > 1 THEN 'classification'
            WHEN n_classes = 0 THEN 'regression'
            ELSE 'clustering' END AS task
FROM first_upload
WHERE n_instances * n_features < 10000000
"""

RESUME_PENDING_DATASETS_SQL = """
SELECT d.dataset_id, t.k
FROM (SELECT DISTINCT dataset_id FROM dataset_columns) d
CROSS JOIN (VALUES (1), (2), (5), (10), (25)) AS t(k)
WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.dataset_id = d.dataset_id AND r.k = t.k)
"""
