"""L2-regularised multinomial logistic regression per dataset, fitted by damped Newton steps.

Objective per dataset: ``0.5 |W|^2 + C * sum(multinomial log-loss)`` over the
training rows, with unpenalised intercepts.  Datasets of at most ``WHOLE_ROWS``
training rows are each fitted in one task.  All larger ones are fitted in the
same passes and none of them is gathered in one task:

* each pass joins the training rows (checkpointed once) with the current
  parameters of their dataset; every Arrow batch adds up its loss, gradient
  and Hessian per dataset in NumPy, and Spark sums the partial arrays by
  entry;
* a small per-dataset step then either accepts the point (objective did not
  rise) and takes a Newton step from it, or halves the last step back toward
  the accepted point (backtracking);
* the parameter table, one row per dataset, is checkpointed every pass, and
  the loop ends when every dataset's gradient is below ``tol`` or after
  ``max_iter`` passes.

Test rows are scored with SQL array expressions: the class of highest
probability (ties to the smallest label) and that probability.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.operators.columns import KEY, feature_vectors
from metalore.session import checkpoint

DS = "dataset_id"
#: Training rows up to which a dataset is fitted in one task.
WHOLE_ROWS = 4096
STATE = ("dataset_id bigint, k int, d int, w array<double>, base array<double>, f_base double, "
         "done boolean")


def class_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """``dataset_id, row_id, side, cls, x, k, d, classes, y`` for classification
    datasets; ``classes`` are the sorted training labels and ``y`` the index of
    the row's label among them (NULL for labels unseen in training)."""
    lab = labels.where(F.col("is_class")).select(*KEY, "side", F.col("label_text").alias("cls"))
    vec = feature_vectors(features.join(lab.select(*KEY), KEY, "left_semi").select(*KEY, "position", "x"))
    classes = lab.where(F.col("side") == "train").groupBy(DS).agg(
        F.array_sort(F.collect_set("cls")).alias("classes"))
    rows = lab.join(vec, KEY, "left").join(classes, DS).select(
        *KEY, "side", "cls", F.coalesce("features", F.array().cast("array<double>")).alias("x"), "classes")
    width = rows.groupBy(DS).agg(F.max(F.size("x")).alias("d"))
    return rows.join(width, DS).select(
        *KEY, "side", "cls", "x", F.size("classes").alias("k"), "d", "classes",
        (F.array_position("classes", F.col("cls")) - 1).cast("int").alias("y"))


def _partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch and dataset: row count, log-loss, gradient and Hessian of the
    unpenalised loss, concatenated in one array ``s``."""
    for pdf in batches:
        out = []
        for ds, g in pdf.groupby(DS, sort=False):
            k, d = int(g["k"].iat[0]), int(g["d"].iat[0])
            w = np.asarray(g["w"].iat[0], dtype=float).reshape(k, d + 1)
            xa = np.ones((len(g), d + 1))
            if d:
                xa[:, :d] = np.stack([np.asarray(v, dtype=float) for v in g["x"]])
            y = g["y"].to_numpy(dtype=int)
            z = xa @ w.T
            z -= z.max(axis=1, keepdims=True)
            p = np.exp(z)
            p /= p.sum(axis=1, keepdims=True)
            loss = -float(np.log(np.maximum(p[np.arange(len(g)), y], 1e-300)).sum())
            r = p.copy()
            r[np.arange(len(g)), y] -= 1.0
            grad = r.T @ xa
            hess = np.empty((k, d + 1, k, d + 1))
            for a in range(k):
                for b in range(a, k):
                    wgt = p[:, a] * ((a == b) - p[:, b])
                    blk = (xa * wgt[:, None]).T @ xa
                    hess[a, :, b, :] = blk
                    hess[b, :, a, :] = blk.T
            out.append((ds, len(g), np.concatenate([[loss], grad.ravel(), hess.ravel()])))
        yield pd.DataFrame(out, columns=[DS, "n", "s"]) if out else pd.DataFrame(
            {DS: pd.Series(dtype="int64"), "n": pd.Series(dtype="int64"), "s": pd.Series(dtype=object)})


def _summed(train: DataFrame, state: DataFrame) -> DataFrame:
    part = train.join(state.where(~F.col("done")).select(DS, "k", "d", "w"), DS).select(
        DS, "k", "d", "w", "x", "y").mapInPandas(_partials, "dataset_id bigint, n long, s array<double>")
    summed = part.select(DS, F.posexplode("s").alias("i", "v")).groupBy(DS, "i").agg(F.sum("v").alias("v"))
    return summed.groupBy(DS).agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("_e")).select(
        DS, F.transform("_e", lambda e: e["v"]).alias("s"))


def _step(c: float, tol: float):
    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples(index=False):
            k, d = int(r.k), int(r.d)
            m = k * (d + 1)
            w = np.asarray(r.w, dtype=float)
            if r.s is None:
                out.append((r.dataset_id, k, d, list(w), r.base, r.f_base, r.done))
                continue
            s = np.asarray(r.s, dtype=float)
            coef = np.ones(m)
            coef[d::d + 1] = 0.0
            f = 0.5 * float((coef * w * w).sum()) + c * s[0]
            base = None if r.base is None else np.asarray(r.base, dtype=float)
            if base is not None and f > r.f_base + 1e-12 * max(1.0, abs(r.f_base)):
                half = 0.5 * (base + w)
                done = bool(np.abs(half - w).max() < 1e-12)
                out.append((r.dataset_id, k, d, list(half), list(base), r.f_base, done))
                continue
            g = coef * w + c * s[1:1 + m]
            h = c * s[1 + m:].reshape(m, m) + np.diag(coef + 1e-10)
            if np.abs(g).max() < tol:
                out.append((r.dataset_id, k, d, list(w), list(w), f, True))
                continue
            delta = np.linalg.lstsq(h, g, rcond=None)[0]
            out.append((r.dataset_id, k, d, list(w - delta), list(w), f, False))
        return pd.DataFrame(out, columns=["dataset_id", "k", "d", "w", "base", "f_base", "done"])
    return step


def _fit_whole(c: float, max_iter: int, tol: float):
    """All steps of a dataset whose training rows are at hand."""
    step = _step(c, tol)

    def fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
        state = pdf.iloc[:1][[DS, "k", "d", "w"]].assign(base=[None], f_base=[None], done=False)
        for _ in range(max_iter):
            sums = next(_partials(iter([pdf.assign(w=[state["w"].iat[0]] * len(pdf))])))
            state = step(state.assign(s=[sums["s"].iat[0]]))
            if state["done"].iat[0]:
                break
        return state
    return fit_one


def fit(rows: DataFrame, c: float = 1.0, max_iter: int = 50, tol: float = 1e-6) -> DataFrame:
    """``dataset_id, k, d, w``: row-major ``k x (d + 1)`` coefficients with the
    intercept last in each row.

    A dataset that doesn't converge within ``max_iter`` passes gets the last
    accepted point, and a warning says how many there are."""
    train = checkpoint(rows.where((F.col("side") == "train") & F.col("y").isNotNull()).select(
        DS, "x", "y"))
    state = checkpoint(rows.select(DS, "k", "d").distinct().select(
        DS, "k", "d", F.array_repeat(F.lit(0.0), F.col("k") * (F.col("d") + 1)).alias("w"),
        F.lit(None).cast("array<double>").alias("base"), F.lit(None).cast("double").alias("f_base"),
        F.lit(False).alias("done")))
    small = train.groupBy(DS).count().where(F.col("count") <= WHOLE_ROWS).select(DS)
    whole = checkpoint(train.join(small, DS).join(state.select(DS, "k", "d", "w"), DS).groupBy(DS).applyInPandas(_fit_whole(c, max_iter, tol), STATE))
    state = checkpoint(state.join(whole.select(DS), DS, "left_anti"))
    train = checkpoint(train.join(state.select(DS), DS, "left_semi"))
    for _ in range(0 if state.isEmpty() else max_iter):
        joined = state.join(_summed(train, state), DS, "left")
        state = checkpoint(joined.groupBy(DS).applyInPandas(_step(c, tol), STATE))
        if state.where(~F.col("done")).isEmpty():
            break
    state = state.unionByName(whole)
    if left := state.where(~F.col("done")).count():
        warnings.warn(f"{left} logistic regressions stopped after {max_iter} passes without converging")
    # ``w`` may be a trial point that was not yet accepted.
    return state.select(DS, "k", "d", F.coalesce("base", "w").alias("w"))


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``dataset_id, row_id, prediction, probability`` for the test rows."""
    test = rows.where(F.col("side") == "test").select(*KEY, "x", "classes").join(model, DS)
    d1 = F.col("d") + 1
    logits = F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda j: F.aggregate(
        F.zip_with("x", F.slice("w", j * d1 + 1, F.col("d")), lambda a, b: a * b),
        F.element_at("w", j * d1 + d1), lambda acc, v: acc + v))
    scored = test.select(*KEY, "classes", logits.alias("z")).select(
        *KEY, "classes", "z", F.array_max("z").alias("zmax"))
    denom = F.aggregate("z", F.lit(0.0), lambda acc, v: acc + F.exp(v - F.col("zmax")))
    return scored.select(
        *KEY, F.element_at("classes", F.array_position("z", F.col("zmax")).cast("int")).alias("prediction"),
        (F.lit(1.0) / denom).alias("probability"))


def logistic_regression(features: DataFrame, labels: DataFrame, c: float = 1.0, max_iter: int = 50,
                        tol: float = 1e-6) -> DataFrame:
    """Fit on each classification dataset's training side and predict its test side."""
    if not 0.0001 <= c <= 25:
        raise ValueError("C must be between 0.0001 and 25")
    rows = class_rows(features, labels)
    return predict(rows, fit(rows, c, max_iter, tol))
