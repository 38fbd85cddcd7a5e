"""Approximate kernel feature maps: random Fourier features and Nystroem.

Random parameters are derived from seeded hashes of (dataset, index), never
from a random generator whose draws depend on partitioning, so the same
dataset always gets the same map.  Per-dataset parameters are small (100 x d
weights, or a few landmarks and a k x k matrix) and are joined to the
instance vectors; the per-instance maps are array expressions evaluated in
generated code.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metalore.operators.columns import KEY

DS = "dataset_id"
_TWO_53 = float(2 ** 53)


def _uniform(*parts: Column) -> Column:
    """A uniform number in (0, 1) from a seeded hash of ``parts``."""
    return (F.pmod(F.xxhash64(*parts), F.lit(2 ** 53)).cast("double") + 0.5) / _TWO_53


def _dims(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy(DS).agg(F.max(F.size("features")).alias("d"))


def rbf_fourier_weights(vectors: DataFrame, n_components: int = 100, gamma: float = 1.0,
                        seed: int = 420) -> DataFrame:
    """``dataset_id, d, w, b``: weights ``W ~ N(0, 2 gamma)`` (row-major d x n) by the
    Box-Muller transform of hashed uniforms, and offsets ``b ~ U(0, 2 pi)``."""
    dims = _dims(vectors)
    cells = dims.select(DS, "d", F.explode(F.sequence(F.lit(0), F.col("d") * n_components - 1)).alias("e"))
    u1 = _uniform(F.lit(seed), F.col(DS), F.col("e"), F.lit(1))
    u2 = _uniform(F.lit(seed), F.col(DS), F.col("e"), F.lit(2))
    w = F.sqrt(-2 * F.ln(u1)) * F.cos(2 * math.pi * u2) * math.sqrt(2 * gamma)
    weights = cells.where(F.col("d") > 0).groupBy(DS, "d").agg(
        F.array_sort(F.collect_list(F.struct("e", w.alias("v")))).alias("_w")).select(
        DS, "d", F.transform("_w", lambda c: c["v"]).alias("w"))
    offsets = F.transform(F.sequence(F.lit(0), F.lit(n_components - 1)),
                          lambda k: 2 * math.pi * _uniform(F.lit(seed), F.col(DS), k, F.lit(3)))
    return dims.join(weights.drop("d"), DS, "left").select(DS, "d", "w", offsets.alias("b"))


def rbf_sampler(vectors: DataFrame, n_components: int = 100, gamma: float = 1.0, seed: int = 420) -> DataFrame:
    """``dataset_id, row_id, vector``: ``sqrt(2/n) cos(x W + b)`` per instance."""
    params = rbf_fourier_weights(vectors, n_components, gamma, seed)
    scale = math.sqrt(2.0 / n_components)
    x, w, b, d = F.col("features"), F.col("w"), F.col("b"), F.col("d")
    proj = F.transform(F.sequence(F.lit(0), F.lit(n_components - 1)), lambda k: F.lit(scale) * F.cos(
        F.element_at(b, k + 1) + F.aggregate(
            F.sequence(F.lit(0), F.size(x) - 1), F.lit(0.0),
            lambda acc, j: acc + F.element_at(x, j + 1) * F.element_at(w, j * n_components + k + 1))))
    out = F.when(d > 0, proj).otherwise(F.transform(b, lambda v: F.lit(scale) * F.cos(v)))
    return vectors.join(params, DS).select(*KEY, out.alias("vector"))


# ---------------------------------------------------------------- Nystroem

def _normalisation(pdf: pd.DataFrame) -> pd.DataFrame:
    """``K^(-1/2)`` of the landmarks' RBF kernel (via SVD, tiny values clipped)."""
    out = []
    for ds, g in pdf.groupby(DS):
        g = g.sort_values("_h")
        pts = np.array([np.asarray(v, dtype=float) for v in g["features"]])
        gamma = float(g["gamma"].iloc[0])
        sq = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2) if pts.size else np.zeros((len(g), len(g)))
        k = np.exp(-gamma * sq)
        u, s, vt = np.linalg.svd(k)
        norm = (u / np.sqrt(np.maximum(s, 1e-12))) @ vt
        out.append({DS: ds, "landmarks": [list(p) for p in pts], "norm": norm.ravel().tolist(), "m": len(g)})
    return pd.DataFrame(out, columns=[DS, "landmarks", "norm", "m"])


def nystroem(vectors: DataFrame, n_components: int = 10, gamma: float | None = None, seed: int = 420) -> DataFrame:
    """``dataset_id, row_id, vector``: RBF kernel values against ``n_components``
    landmark instances (smallest seeded row hashes), times ``K_mm^(-1/2)``.

    ``gamma`` defaults to ``1 / d``.  The landmark pick is a ranking window with
    a limit, which Spark evaluates as a partial top-k before the shuffle, so
    only ``n_components`` rows per dataset and task move."""
    h = F.xxhash64(F.lit(seed), F.col(DS), F.col("row_id"))
    g = F.lit(float(gamma)) if gamma is not None else F.lit(1.0) / F.greatest(F.size("features"), F.lit(1))
    ranked = vectors.select(*KEY, "features", h.alias("_h"), g.alias("gamma")).withColumn(
        "_r", F.row_number().over(Window.partitionBy(DS).orderBy("_h", "row_id")))
    landmarks = ranked.where(F.col("_r") <= n_components).drop("_r")
    params = landmarks.groupBy(DS).applyInPandas(
        _normalisation, "dataset_id bigint, landmarks array<array<double>>, norm array<double>, m int")
    x = F.col("features")
    gam = F.lit(1.0) / F.greatest(F.size(x), F.lit(1)) if gamma is None else F.lit(float(gamma))
    kvec = F.transform("landmarks", lambda l: F.exp(-gam * F.aggregate(
        F.zip_with(x, l, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)))
    m = F.col("m")
    # As a lambda's variable the kernel values are computed once for each row, not once for each use.
    out = F.transform(F.array(kvec), lambda values: F.transform(F.sequence(F.lit(0), m - 1), lambda i: F.aggregate(
        F.sequence(F.lit(0), m - 1), F.lit(0.0),
        lambda acc, j: acc + F.element_at(values, j + 1) * F.element_at("norm", i * m + j + 1))))[0]
    return vectors.join(params, DS).select(*KEY, out.alias("vector"))
