"""FastICA: unmix each dataset's features into statistically independent components.

Symmetric (parallel) FastICA with the log-cosh contrast on whitened data:

1. whitening from each dataset's covariance eigen-decomposition
   (``metalore.operators.covariance``), dropping numerically null directions;
2. a fixed-point iteration ``W <- E[g(Wz) z^T] - diag(E[g'(Wz)]) W`` followed
   by symmetric decorrelation ``W <- (W W^T)^(-1/2) W``, with ``g = tanh``.

The whitened rows of a dataset lie in blocks of a bounded size.  Datasets of one
block are unmixed where they lie.  For larger ones every iteration is one pass
over their blocks: each adds up its ``g(Wz) z^T`` and ``g'(Wz)``, and one small
update runs per dataset, until the change of each is within the tolerance.
"""

from __future__ import annotations

import pickle
import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.operators.covariance import covariance_matrices, dataset_means, eigen_decompositions
from metalore.session import checkpoint

DS = "dataset_id"
#: Numbers in a block of rows.
BLOCK_CELLS = 1 << 20
_MODEL = "dataset_id long, w binary, change double"


def _sym_decorrelate(w: np.ndarray) -> np.ndarray:
    s, u = np.linalg.eigh(w @ w.T)
    s = np.clip(s, np.finfo(float).tiny, None)
    return (u * (1.0 / np.sqrt(s))) @ u.T @ w


def _whitening(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per dataset: whitening rows ``k`` (n x d) and a deterministic starting unmixing matrix."""
    out = []
    for ds, d, ev, comp in zip(pdf[DS], pdf["d"], pdf["eigenvalues"], pdf["components"]):
        ev = np.asarray(ev, dtype=float)
        comp = np.asarray(comp, dtype=float).reshape(d, d)
        keep = ev > max(ev.max(), 0.0) * 1e-12 if len(ev) else np.zeros(0, dtype=bool)
        k = comp[keep] / np.sqrt(ev[keep])[:, None]
        n = int(keep.sum())
        rng = np.random.default_rng(int(ds) & 0x7FFFFFFF)
        w = _sym_decorrelate(rng.normal(size=(n, n))) if n else np.zeros((0, 0))
        out.append({DS: int(ds), "n": n, "k": k.tobytes(), "w": w.tobytes(), "change": np.inf})
    return pd.DataFrame(out, columns=[DS, "n", "k", "w", "change"])


def _pack(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({DS: [pdf[DS].iat[0]], "blocks": [pdf["blocks"].iat[0]], "ids": [pdf["row_id"].to_numpy(dtype=np.int64).tobytes()],
                         "x": [np.array(pdf["features"].tolist(), dtype=float).tobytes()]})


def _square(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data).reshape(n, n)


def _whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        z = [((np.frombuffer(r.x).reshape(-1, len(r.means)) - r.means) @ np.frombuffer(r.k).reshape(r.n, -1).T).tobytes()
             for r in pdf.itertuples(index=False)]
        yield pdf[[DS, "blocks", "n", "ids"]].assign(z=z)


def _sums(z: np.ndarray, w: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    g = np.tanh(z @ w.T)
    return len(z), g.T @ z, (1.0 - g * g).sum(axis=0)


def _next(w: np.ndarray, m: int, gz: np.ndarray, gp: np.ndarray) -> tuple[np.ndarray, float]:
    """The next unmixing matrix and how far its rows turned."""
    new = _sym_decorrelate(gz / m - (gp / m)[:, None] * w)
    return new, float(np.max(np.abs(np.abs(np.einsum("ij,ij->i", new, w)) - 1.0)))


def _dealt(df: DataFrame) -> DataFrame:
    """Blocks dealt evenly to tasks: a few of them take long to work on."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), DS, F.xxhash64("ids"))


def _unmix_over_blocks(blocks: DataFrame, models: DataFrame, max_iter: int, tol: float) -> DataFrame:
    """Models of datasets with several blocks, pass by pass."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sums = [pickle.dumps(_sums(np.frombuffer(r.z).reshape(-1, r.n), _square(r.w, r.n))) for r in pdf.itertuples(index=False)]
            yield pdf[[DS, "n", "w"]].assign(sums=sums)

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            moved = [_next(_square(r.w, r.n), *map(sum, zip(*map(pickle.loads, r.parts)))) for r in pdf.itertuples(index=False)]
            yield pd.DataFrame({DS: pdf[DS], "w": [w.tobytes() for w, _ in moved], "change": [change for _, change in moved]})

    ended = models.where(F.col("change") <= tol)
    for _ in range(max_iter):
        active = models.where(F.col("change") > tol)
        parts = blocks.join(active, DS).select(DS, "n", "w", "z").mapInPandas(add_up, "dataset_id long, n int, w binary, sums binary")
        summed = parts.groupBy(DS).agg(F.first("n").alias("n"), F.first("w").alias("w"), F.collect_list("sums").alias("parts"))
        models = checkpoint(summed.mapInPandas(update, _MODEL))
        ended = ended.unionByName(models.where(F.col("change") <= tol))
        if models.where(F.col("change") > tol).isEmpty():
            return ended
    return ended.unionByName(models.where(F.col("change") > tol))


def fast_ica(features: DataFrame, vectors: DataFrame, max_iter: int = 200, tol: float = 1e-4,
             block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``dataset_id, row_id, vector``: each instance's independent-component scores.

    Datasets that don't converge within ``max_iter`` passes keep their last
    components, and a warning says how many there are."""
    dec = eigen_decompositions(covariance_matrices(features, vectors))
    start = checkpoint(dec.mapInPandas(lambda batches: map(_whitening, batches), "dataset_id long, n int, k binary, w binary, change double")
                       .where("n > 0").join(dataset_means(features), DS))
    sizes = vectors.groupBy(DS).agg(F.ceil(F.sum(F.size("features")) / block_cells).cast("int").alias("blocks"))
    packed = vectors.join(sizes.where("blocks > 0"), DS).groupBy(DS, F.pmod(F.xxhash64("row_id"), "blocks")).applyInPandas(
        _pack, "dataset_id long, blocks int, ids binary, x binary")
    white = checkpoint(_dealt(packed.join(start.select(DS, "n", "k", "means"), DS)).mapInPandas(
        _whiten, "dataset_id long, blocks int, n int, ids binary, z binary"))

    def unmix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                z, w, change = np.frombuffer(r.z).reshape(-1, r.n), _square(r.w, r.n), r.change
                for _ in range(max_iter):
                    w, change = _next(w, *_sums(z, w))
                    if change <= tol:
                        break
                yield pd.DataFrame({DS: [r.dataset_id], "w": [w.tobytes()], "change": [change]})

    first = start.select(DS, "w", "change")
    models = checkpoint(_dealt(white.where("blocks = 1").join(first, DS)).mapInPandas(unmix, _MODEL))
    several = checkpoint(white.where("blocks > 1"))
    if not several.isEmpty():
        models = models.unionByName(_unmix_over_blocks(several, first.join(several.select(DS).distinct(), DS), max_iter, tol))
    left = models.where(F.col("change") > tol).count()
    if left:
        warnings.warn(f"the components of {left} datasets did not converge within {max_iter} passes")

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                yield pd.DataFrame({DS: r.dataset_id, "row_id": np.frombuffer(r.ids, dtype=np.int64),
                                    "vector": list(np.frombuffer(r.z).reshape(-1, r.n) @ _square(r.w, r.n).T)})

    return white.join(models.select(DS, "w"), DS).mapInPandas(scores, "dataset_id long, row_id long, vector array<double>")
