"""The dataset profiler: every implemented meta-feature group for every stored
dataset in one long table, and recommendations from a freshly computed profile.

Each group is an independent aggregate plan over the shared profiler inputs;
the union is one Spark job graph, so Spark schedules the groups together and
reads each input once per stage that needs it.  A dataset whose groups all
produce nothing keeps one row with NULL measure and value, so a failed
extraction stays visible downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.functions.measures import VECTOR_NAMES
from metalore.operators import complexity as CX
from metalore.operators import covariance as CV
from metalore.operators import metafeatures as MF
from metalore.operators.class_blocks import class_blocks, unit_features
from metalore.operators.class_distances import mf_cluster_pairwise
from metalore.operators.profile_inputs import ProfileInputs, materialized
from metalore.operators.transforms import instance_vectors
from metalore.session import checkpoint
from metalore.plans.recommend import aligned_vectors, clean_requests, recommend

PROFILE_COLUMNS = ["dataset_id", "measure", "value"]


def profile_datasets(cells: DataFrame, columns: DataFrame) -> DataFrame:
    """``dataset_id, measure, value`` for every stored dataset and computed measure."""
    inp = materialized(ProfileInputs.build(cells, columns))
    vectors = checkpoint(instance_vectors(inp.features, inp.instances))
    cov = checkpoint(CV.covariance_matrices(inp.features, vectors))
    blocks, classes = class_blocks(inp, vectors)
    unit_blocks, _ = class_blocks(inp, instance_vectors(unit_features(inp.features), inp.instances))
    n = inp.instances.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    single = [wide.select("dataset_id", F.lit(name).alias("measure"), F.col(name).cast("double").alias("value"))
              for name, wide in (("nr_outliers", MF.mf_outliers(inp)), ("nr_norm", MF.mf_normality(inp)),
                                 ("gravity", MF.mf_gravity(inp)))]
    groups = [
        MF.mf_general(inp, cells, columns), MF.mf_class_balance(inp), MF.mf_moments(inp),
        MF.mf_quantiles(inp), MF.mf_means(inp), MF.mf_sparsity(inp), *single,
        MF.mf_cluster_centroid(inp), MF.mf_info_theory(inp, cells, columns),
        CV.mf_correlation(cov, inp.datasets), CV.mf_eigenvalues(cov, inp.datasets),
        CV.mf_dimensionality(cov, n, inp.datasets),
        CV.mf_discriminant(inp.features, vectors, inp.classes, inp.datasets),
        CX.mf_overlap(blocks, columns), CX.mf_linearity(unit_blocks, columns), CX.mf_neighborhood(unit_blocks, columns),
        mf_cluster_pairwise(blocks, classes, inp.datasets),
    ]
    # Each group runs as its own job and is written once; the union then reads
    # short lineages instead of one plan holding every group's aggregates.
    long = None
    for g in groups:
        part = checkpoint(g.select(*PROFILE_COLUMNS))
        long = part if long is None else long.unionByName(part)
    present = long.where(F.col("value").isNotNull()).select("dataset_id").distinct()
    failed = inp.datasets.join(present, "dataset_id", "left_anti").select(
        "dataset_id", F.lit(None).cast("string").alias("measure"), F.lit(None).cast("double").alias("value"))
    return long.join(failed.select("dataset_id"), "dataset_id", "left_anti").unionByName(failed)


def recommend_for_dataset(requests: DataFrame, cells: DataFrame, columns: DataFrame, profiles: DataFrame,
                          kb: DataFrame) -> DataFrame:
    """Recommendations for requests on stored datasets: profile the requested
    datasets from their contents, then compare them with knowledge-base datasets
    on all measures of the task's distance vector."""
    req = clean_requests(requests).join(columns.select("dataset_id").distinct(), "dataset_id", "left_semi")
    wanted = req.select("dataset_id").distinct()
    profile = profile_datasets(cells.join(wanted, "dataset_id", "left_semi"),
                               columns.join(wanted, "dataset_id", "left_semi"))
    qv = aligned_vectors(profile, req.select("dataset_id", "task").distinct(), VECTOR_NAMES)
    cv = aligned_vectors(profiles, kb.select("dataset_id", "task").distinct(), VECTOR_NAMES)
    return recommend(req, qv, cv, kb)
