"""One entry point per job: each reads the store's tables from ``tables_dir``
and returns the job's result as a DataFrame (nothing is collected).

These are the functions a scheduler or notebook calls; the operators they
compose live in ``metalore.operators``, ``metalore.sources`` and
``metalore.plans``.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metalore.operators import boosting as BO
from metalore.operators import class_blocks as CB
from metalore.operators import class_distances as CD
from metalore.operators import columns as C
from metalore.operators import complexity as CX
from metalore.operators import covariance as CV
from metalore.operators import estimators as ES
from metalore.operators import feature_tests as FT
from metalore.operators import forests as FO
from metalore.operators import ica as ICA
from metalore.operators import kernels as K
from metalore.operators import logistic as LR
from metalore.operators import quantiles as Q
from metalore.operators import transforms as T
from metalore.operators import trees as TR
from metalore.operators import encoding as E
from metalore.operators import measure_groups as G
from metalore.operators import search_space as SP
from metalore.operators import splits as S
from metalore.operators import history as H
from metalore.operators import metafeatures as MF
from metalore.operators.profile_inputs import ProfileInputs, materialized
from metalore.plans import knowledge_base as KB
from metalore.plans import meta_model as MM
from metalore.plans import profile as P
from metalore.plans import recommend as R
from metalore.plans import scoring as SC
from metalore.sources.run_history import write_run_history
from metalore.sources.search_logs import ingest_search_logs as _ingest_logs
from metalore.sources.search_logs import write_search_logs
from metalore.session import state_path
from metalore.sources.tables import Tables, table_path
from metalore.streaming import ingest as ST


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _inputs(t: Tables) -> ProfileInputs:
    return ProfileInputs.build(t.dataset_cells, t.dataset_columns)


def _kb(t: Tables) -> DataFrame:
    return KB.knowledge_base_from_logs(t.search_log_lines, t.dataset_catalog, t.dataset_profiles)


# ---------------------------------------------------------------- run history

def dedupe_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.dedupe_runs(_t(spark, tables_dir).run_log)


def best_score_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.best_score_runs(_t(spark, tables_dir).run_log)


def fastest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.fastest_runs(_t(spark, tables_dir).run_log)


def label_runs_against_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.label_runs_against_baseline(_t(spark, tables_dir).run_log)


def encode_run_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.encode_run_steps(t.run_log, t.dataset_catalog)


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.category_codes(_t(spark, tables_dir).run_log)


def resume_pending_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.resume_pending_datasets(t.dataset_columns, t.run_log)


def select_catalog_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.select_catalog_datasets(_t(spark, tables_dir).dataset_catalog)


def _output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the tables of one run of ``job``, where later sessions find it."""
    return state_path(spark, f"{job}-{uuid.uuid4().hex}")


def ingest_run_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the run history by task and the rejected records to ``out_dir``
    (a new folder by default) and return the history."""
    t = _t(spark, tables_dir)
    return write_run_history(t.run_log, t.dataset_catalog, out_dir or _output_folder(spark, "run_history"))


def ingest_search_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the evaluations by task and the rejected lines to ``out_dir``
    (a new folder by default) and return the evaluations."""
    t = _t(spark, tables_dir)
    return write_search_logs(t.search_log_lines, t.dataset_catalog, out_dir or _output_folder(spark, "search_logs"))


def search_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return KB.search_progress(_ingest_logs(t.search_log_lines, t.dataset_catalog)[0])


def build_knowledge_base(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the knowledge base by task and its datasets' profiles to ``out_dir``
    (a new folder by default) and return the knowledge base."""
    t = _t(spark, tables_dir)
    return KB.write_knowledge_base(_kb(t), t.dataset_profiles, out_dir or _output_folder(spark, "knowledge_base"))


# ---------------------------------------------------------------- recommendation

def profile_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.profile_vectors(t.dataset_profiles, t.dataset_catalog)


def nearest_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.nearest_datasets(t.dataset_profiles, t.dataset_catalog)


def nearest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return R.nearest_recommendations(t.recommend_requests, t.dataset_profiles, _kb(t))


def recommend_by_closed_form_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    requested = t.recommend_requests.select("dataset_id").distinct()
    cells = t.dataset_cells.join(requested, "dataset_id", "left_semi")
    cols = t.dataset_columns.join(requested, "dataset_id", "left_semi")
    inp = materialized(ProfileInputs.build(cells, cols))
    computed = MF.closed_form_vector_measures(inp, cells, cols)
    return R.recommend_by_closed_form_profile(t.recommend_requests, computed, t.dataset_profiles, _kb(t),
                                              cols.select("dataset_id").distinct())


# ---------------------------------------------------------------- dataset contents

def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.column_roles(_t(spark, tables_dir).dataset_columns)


def dataset_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.dataset_points(t.dataset_cells, t.dataset_columns)


def impute_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.impute_numeric(t.dataset_cells, t.dataset_columns)


def impute_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.impute_target(t.dataset_cells, t.dataset_columns)


def impute_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return C.impute_categorical(t.dataset_cells, t.dataset_columns)


# ---------------------------------------------------------------- meta-features

def mf_general(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return MF.mf_general(_inputs(t), t.dataset_cells, t.dataset_columns)


def mf_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_class_balance(_inputs(_t(spark, tables_dir)))


def mf_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_moments(_inputs(_t(spark, tables_dir)))


def mf_normality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns per dataset that a normality test does not reject at 5%."""
    return MF.mf_normality(_inputs(_t(spark, tables_dir)))


def mf_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_quantiles(_inputs(_t(spark, tables_dir)))


def mf_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_means(_inputs(_t(spark, tables_dir)))


def mf_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_sparsity(_inputs(_t(spark, tables_dir)))


def mf_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_outliers(_inputs(_t(spark, tables_dir)))


def mf_gravity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_gravity(_inputs(_t(spark, tables_dir)))


def mf_cluster_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MF.mf_cluster_centroid(_inputs(_t(spark, tables_dir)))




# ---------------------------------------------------------------- encoding, splits, groups

def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return E.one_hot_encode(t.dataset_cells, t.dataset_columns)


def target_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return E.target_encode(t.dataset_cells, t.dataset_columns)


def encode_by_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return E.encode_by_cardinality(t.dataset_cells, t.dataset_columns)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.holdout_split(_t(spark, tables_dir).dataset_cells)


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.assign_folds(C.labelled_instances(t.dataset_cells, t.dataset_columns))


def sample_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return S.sample_datasets(t.dataset_profiles, t.dataset_catalog)


def measure_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.measure_groups(_t(spark, tables_dir).dataset_profiles)


def profile_group_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return G.profile_group_subsets(t.dataset_profiles, t.dataset_catalog)


def expand_search_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.expand_search_space(_t(spark, tables_dir).search_space)


# ---------------------------------------------------------------- feature transforms and tests

def _features(t: Tables) -> DataFrame:
    return _inputs(t).features


def _vectors(t: Tables) -> DataFrame:
    inp = _inputs(t)
    return T.instance_vectors(inp.features, inp.instances)


def scale_max_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.scale_max_abs(_features(_t(spark, tables_dir)))


def scale_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.scale_min_max(_features(_t(spark, tables_dir)))


def scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.scale_standard(_features(_t(spark, tables_dir)))


def scale_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.scale_robust(_features(_t(spark, tables_dir)))


def binarize(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    return T.binarize(_features(_t(spark, tables_dir)), threshold)


def select_variance(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    return T.select_variance(_features(_t(spark, tables_dir)), threshold)


def normalize_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.normalize_rows(_vectors(_t(spark, tables_dir)))


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.polynomial_features(_vectors(_t(spark, tables_dir)))


def select_fwe(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    inp = _inputs(_t(spark, tables_dir))
    return FT.select_fwe(inp.features, inp.instances, alpha)


def select_percentile(spark: SparkSession, tables_dir: str, percentile: int = 10) -> DataFrame:
    inp = _inputs(_t(spark, tables_dir))
    return FT.select_percentile(inp.features, inp.instances, percentile)


def approx_quantile_profile(spark: SparkSession, tables_dir: str, rel_error: float = 0.001) -> DataFrame:
    t = _t(spark, tables_dir)
    return Q.approx_quantile_profile(C.numeric_feature_cells(t.dataset_cells, t.dataset_columns),
                                     C.numeric_feature_columns(t.dataset_columns), rel_error)


def exact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of every numeric feature column, however large."""
    t = _t(spark, tables_dir)
    return Q.exact_quartiles(C.numeric_feature_cells(t.dataset_cells, t.dataset_columns),
                             C.numeric_feature_columns(t.dataset_columns))


# ---------------------------------------------------------------- covariance structure

def _covariance(t: Tables) -> tuple[ProfileInputs, DataFrame]:
    inp = _inputs(t)
    vectors = T.instance_vectors(inp.features, inp.instances)
    return inp, CV.covariance_matrices(inp.features, vectors)


def mf_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, cov = _covariance(_t(spark, tables_dir))
    return CV.mf_correlation(cov, inp.datasets)


def mf_eigenvalues(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, cov = _covariance(_t(spark, tables_dir))
    return CV.mf_eigenvalues(cov, inp.datasets)


def mf_dimensionality(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp, cov = _covariance(_t(spark, tables_dir))
    n = inp.instances.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    return CV.mf_dimensionality(cov, n, inp.datasets)


def pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = _inputs(_t(spark, tables_dir))
    return CV.pca(inp.features, T.instance_vectors(inp.features, inp.instances))


# ---------------------------------------------------------------- continuous ingest

def _stream_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output and progress folder of a streaming job, under the configured
    checkpoint folder and keyed by its input folder, so a later run resumes."""
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return state_path(spark, f"{job}-{digest}")


def stream_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the run-record stream until all appended records are processed and
    return the history it has written."""
    t = _t(spark, tables_dir)
    out = _stream_folder(spark, "stream_run_history", tables_dir)
    ST.run_history_stream(spark, table_path(tables_dir, "run_log"), t.dataset_catalog, out)
    return ST.read_history(spark, out)


def stream_search_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the log-line stream until all appended lines are processed and
    return the evaluations it has written."""
    t = _t(spark, tables_dir)
    out = _stream_folder(spark, "stream_search_logs", tables_dir)
    ST.search_log_stream(spark, table_path(tables_dir, "search_log_lines"), t.dataset_catalog, out)
    return ST.read_evaluations(spark, out)


# ---------------------------------------------------------------- improvement model

def _model_folder(spark: SparkSession, tables_dir: str) -> str:
    return _stream_folder(spark, "meta_models", tables_dir)


def train_meta_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate and save the improvement models; returns one row per model."""
    t = _t(spark, tables_dir)
    return MM.train_meta_models(spark, t.run_log, t.dataset_catalog, t.dataset_profiles,
                                _model_folder(spark, tables_dir))


def predict_improvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each chain query with the saved models, training them first when
    none are saved yet."""
    t = _t(spark, tables_dir)
    folder = _model_folder(spark, tables_dir)
    if MM.latest_version(spark, folder) is None:
        train_meta_model(spark, tables_dir)
    return MM.predict_improvement(spark, t.chain_queries, t.dataset_profiles, folder)


def mf_info_theory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return MF.mf_info_theory(_inputs(t), t.dataset_cells, t.dataset_columns)


# ---------------------------------------------------------------- separation of classes

def _class_blocks(t: Tables, scaled: bool) -> tuple[ProfileInputs, DataFrame, DataFrame]:
    inp = _inputs(t)
    features = CB.unit_features(inp.features) if scaled else inp.features
    return inp, *CB.class_blocks(inp, T.instance_vectors(features, inp.instances))


def mf_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far features overlap between the classes of each dataset."""
    t = _t(spark, tables_dir)
    return CX.mf_overlap(_class_blocks(t, scaled=False)[1], t.dataset_columns)


def mf_linearity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training error of a linear classifier for each two classes."""
    t = _t(spark, tables_dir)
    return CX.mf_linearity(_class_blocks(t, scaled=True)[1], t.dataset_columns)


def mf_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows next to other classes, and the nearest neighbour's error between rows of one class."""
    t = _t(spark, tables_dir)
    return CX.mf_neighborhood(_class_blocks(t, scaled=True)[1], t.dataset_columns)


def mf_cluster_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well classes form clusters, from all distances between rows."""
    inp, blocks, classes = _class_blocks(_t(spark, tables_dir), scaled=False)
    return CD.mf_cluster_pairwise(blocks, classes, inp.datasets)


# ---------------------------------------------------------------- full profile

def profile_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every implemented meta-feature of every stored dataset, long."""
    t = _t(spark, tables_dir)
    return P.profile_datasets(t.dataset_cells, t.dataset_columns)


def write_profiles(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Compute the full profile and write it as one Parquet table."""
    profile_datasets(spark, tables_dir).write.parquet(out_path)


def recommend_for_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend pipelines for each request from a full profile of its stored contents."""
    t = _t(spark, tables_dir)
    return P.recommend_for_dataset(t.recommend_requests, t.dataset_cells, t.dataset_columns,
                                   t.dataset_profiles, _kb(t))


# ---------------------------------------------------------------- estimators

def _prepared(t: Tables) -> tuple[DataFrame, DataFrame]:
    return ES.prepared_cells(t.dataset_cells, t.dataset_columns)


def naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian naive Bayes per classification dataset, test-side predictions."""
    return ES.gaussian_naive_bayes(*_prepared(_t(spark, tables_dir)))


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares with an intercept per regression dataset, test-side predictions."""
    return ES.linear_regression(*_prepared(_t(spark, tables_dir)))


def knn_predict(spark: SparkSession, tables_dir: str, n_neighbors: int = 5, p: int = 2) -> DataFrame:
    """Nearest-neighbour vote or mean per dataset, test-side predictions."""
    return ES.knn_predict(*_prepared(_t(spark, tables_dir)), n_neighbors=n_neighbors, p=p)


def decision_tree(spark: SparkSession, tables_dir: str, max_depth: int = 5, min_samples_leaf: int = 1,
                  criterion: str = "gini") -> DataFrame:
    """Decision tree per dataset (classification or regression by target type),
    test-side predictions."""
    return TR.decision_tree(*_prepared(_t(spark, tables_dir)), max_depth=max_depth,
                            min_samples_leaf=min_samples_leaf, criterion=criterion)


def random_forest(spark: SparkSession, tables_dir: str, max_features: float = 0.0, bootstrap: bool = True,
                  min_samples_leaf: int = 1) -> DataFrame:
    """A forest of 100 trees per dataset, test-side predictions."""
    return FO.random_forest(*_prepared(_t(spark, tables_dir)), max_features, bootstrap, min_samples_leaf)


def extra_trees(spark: SparkSession, tables_dir: str, max_features: float = 0.0, bootstrap: bool = False,
                min_samples_leaf: int = 1) -> DataFrame:
    """A forest of 100 trees with random thresholds per dataset, test-side predictions."""
    return FO.extra_trees(*_prepared(_t(spark, tables_dir)), max_features, bootstrap, min_samples_leaf)


def gradient_boosting(spark: SparkSession, tables_dir: str, learning_rate: float = 0.1, max_depth: int = 3, subsample: float = 1.0,
                      max_features: float = 1.0, loss: str = "ls") -> DataFrame:
    """100 rounds of gradient-boosted trees per dataset, test-side predictions."""
    settings = BO.BoostSettings(100, learning_rate, max_depth, subsample, max_features, loss)
    return BO.gradient_boosting(*_prepared(_t(spark, tables_dir)), settings)


def logistic_regression(spark: SparkSession, tables_dir: str, c: float = 1.0) -> DataFrame:
    """L2 multinomial logistic regression per classification dataset, test-side
    predictions with the predicted class's probability."""
    return LR.logistic_regression(*_prepared(_t(spark, tables_dir)), c=c)


def linear_svc(spark: SparkSession, tables_dir: str, c: float = 1.0, loss: str = "squared_hinge") -> DataFrame:
    """Linear support vector classifiers, each class against the rest, test-side predictions."""
    return SC.predict_held_out(*_prepared(_t(spark, tables_dir)), f"LinearSVC(C={c}, loss={loss})")


def linear_svr(spark: SparkSession, tables_dir: str, c: float = 1.0, epsilon: float = 0.0,
               loss: str = "epsilon_insensitive") -> DataFrame:
    """Linear support vector regression per dataset, test-side predictions."""
    return SC.predict_held_out(*_prepared(_t(spark, tables_dir)), f"LinearSVR(C={c}, epsilon={epsilon}, loss={loss})")


def elastic_net_cv(spark: SparkSession, tables_dir: str, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net regression with a cross-validated penalty, test-side predictions."""
    return SC.predict_held_out(*_prepared(_t(spark, tables_dir)), f"ElasticNetCV(l1_ratio={l1_ratio})")


def lasso_cv(spark: SparkSession, tables_dir: str, normalize: bool = True) -> DataFrame:
    """Lasso regression with a cross-validated penalty, test-side predictions."""
    steps = ("StandardScaler()",) if normalize else ()
    return SC.predict_held_out(*_prepared(_t(spark, tables_dir)), "LassoLarsCV()", steps)


# ---------------------------------------------------------------- scoring pipelines

def score_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ten-fold score of every recommended pipeline on the requested dataset."""
    t = _t(spark, tables_dir)
    return SC.score_recommendations(recommend_for_dataset(spark, tables_dir), t.recommend_requests, t.dataset_cells, t.dataset_columns)


def collect_baseline_runs(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Score the baselines of every stored dataset and append them to the history in
    ``history_dir`` (by default a folder that later sessions find)."""
    t = _t(spark, tables_dir)
    return SC.appended(SC.baseline_runs(t.dataset_cells, t.dataset_columns), history_dir or state_path(spark, "baseline_runs"))


def evaluate_run_configs(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Run every recorded configuration of stored datasets again and append the results to
    the history in ``history_dir`` (by default a folder that later sessions find)."""
    t = _t(spark, tables_dir)
    return SC.appended(SC.rerun_configurations(t.run_log, t.dataset_cells, t.dataset_columns), history_dir or state_path(spark, "repeated_runs"))


# ---------------------------------------------------------------- kernel maps

def rbf_sampler(spark: SparkSession, tables_dir: str, n_components: int = 100, gamma: float = 1.0) -> DataFrame:
    """Random Fourier features of every labelled instance (Gaussian kernel)."""
    return K.rbf_sampler(_vectors(_t(spark, tables_dir)), n_components, gamma)


def nystroem(spark: SparkSession, tables_dir: str, n_components: int = 10) -> DataFrame:
    """Nystroem RBF features of every labelled instance from sampled landmarks."""
    return K.nystroem(_vectors(_t(spark, tables_dir)), n_components)


def agglomerate_features(spark: SparkSession, tables_dir: str, n_clusters: int = 2) -> DataFrame:
    """Pool each dataset's columns into Ward clusters of columns, by the mean."""
    inp = _inputs(_t(spark, tables_dir))
    return CV.agglomerate_features(inp.features, T.instance_vectors(inp.features, inp.instances), n_clusters)


def fast_ica(spark: SparkSession, tables_dir: str, max_iter: int = 200, tol: float = 1e-4) -> DataFrame:
    """Independent components of each dataset's features (symmetric FastICA)."""
    inp = _inputs(_t(spark, tables_dir))
    return ICA.fast_ica(inp.features, T.instance_vectors(inp.features, inp.instances), max_iter, tol)


def mf_discriminant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical correlations, discriminant count, Wilks' lambda and Box's M ratio."""
    inp = _inputs(_t(spark, tables_dir))
    return CV.mf_discriminant(inp.features, T.instance_vectors(inp.features, inp.instances), inp.classes,
                              inp.datasets)
