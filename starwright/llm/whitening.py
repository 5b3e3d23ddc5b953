"""Whitening of embeddings by their leading principal components.

The covariance is never formed. A Jacobi-Davidson search on the driver holds a few
vectors as long as one embedding and asks for products with them; each product is one
pass over all embeddings, which tasks centre, multiply and sum. Every round improves the
wanted components at once: a correction equation for each, projected off those already
known, is solved roughly by MINRES, whose steps share their passes. Components whose
residual is down to rounding are locked and kept out of the further search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.session import scratch_path

#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this size count as not finite.
LARGEST = float(1 << 40)

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(columns: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``columns`` add to the orthonormal ``others``."""
    size = np.linalg.norm(columns, axis=0)
    columns = columns[:, size > 0] / size[size > 0]
    for _ in range(2):
        for known in others:
            columns = columns - known @ (known.T @ columns)
        if not columns.shape[1]:
            break
        left, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, size > 1e-10]
    return columns


def minres(apply: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Rough solutions of one symmetric system for each column of ``right``. All columns take
    their steps together, until every residual has shrunk by ``reduction``."""
    beta = np.linalg.norm(right, axis=0)
    target = beta * reduction
    v, v_old = right / np.where(beta > 0, beta, 1), np.zeros_like(right)
    w, w_old, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    eta, c, c_old, s, s_old = beta.copy(), np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_old
        following = np.linalg.norm(p, axis=0)
        diagonal = c * alpha - c_old * s * beta
        length = np.hypot(diagonal, following)
        length = np.where(length > 0, length, 1)
        w, w_old = (v - s_old * beta * w_old - (s * alpha + c_old * c * beta) * w) / length, w
        c, c_old, s, s_old = diagonal / length, c, following / length, s
        x += c * eta * w
        eta = -s * eta
        v, v_old, beta = p / np.where(following > 0, following, 1), v, following
        if (np.abs(eta) <= target).all():
            break
    return x


def leading_eigenpairs(product: Product, size: int, wanted: int, *, steps: int = 2, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns. ``product`` multiplies the matrix by the columns it is given."""
    wanted = min(wanted, size)
    most = max(12 * wanted, 40)
    basis = orthonormal(np.random.default_rng(seed).normal(size=(size, min(size, wanted + 4))))
    image = product(basis)
    locked, values, scale = np.zeros((size, 0)), [], 0.0
    while len(values) < wanted:
        inner = basis.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(scale, abs(ritz[0]))
        left = min(wanted - len(values), len(ritz))
        residual = image[:, :left] - basis[:, :left] * ritz[:left]
        residual -= locked @ (locked.T @ residual)
        good = np.linalg.norm(residual, axis=0) <= 8 * max(size, 16) * np.finfo(float).eps * scale
        # Where basis and locked vectors fill the space, the pairs are exact but for rounding.
        full = basis.shape[1] + len(values) >= size
        done = left if full else int(np.argmin(np.append(good, False)))
        locked, values = np.concatenate([locked, basis[:, :done]], axis=1), values + list(ritz[:done])
        basis, image = basis[:, done:most], image[:, done:most]
        if len(values) == wanted:
            break
        near, value, residual = basis[:, : left - done], ritz[done:left], residual[:, done:]

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - near @ (near.T @ columns)

        update = minres(lambda v: projected(product(v) - v * value), -projected(residual), steps, 0.1)
        if basis.shape[1] + update.shape[1] > most:
            basis, image = basis[:, : 4 * wanted], image[:, : 4 * wanted]
        new = orthonormal(update, locked, basis)
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(len(values) + seed).normal(size=(size, 1)), locked, basis)
        basis, image = np.concatenate([basis, new], axis=1), np.concatenate([image, product(new)], axis=1)
    order = np.argsort(values)[::-1]
    vectors = locked[:, order]
    return np.array(values)[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(wanted)])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The batch's embeddings as whole numbers, one row each."""
    flat = np.asarray(pc.list_flatten(batch["vector"])).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(batch), -1) + SHIFT


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all embeddings: each task adds up ``part`` of its batches, Spark the tasks."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(parts, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    table = sums.toArrow()
    return np.asarray(table["value"])[np.argsort(np.asarray(table["place"]))]


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8) -> DataFrame:
    """Every embedding projected on the leading principal components, at unit variance.

    Returns ``id_column, n, deviation, whitened, explained, identity_error``: the number of
    embeddings, the exact squared distance of ``n`` times the embedding from the sum of all,
    the coordinates, each component's share of the variance, and the largest entry by which
    the covariance of all coordinates differs from the identity.

    Embeddings are first rounded down to multiples of 1/1024. Those that are NULL or hold
    NULL, non-finite or huge entries are left out, and so are those of another length than
    most. There are fewer components where the embeddings span fewer dimensions, none if all
    are equal. Repeated rows count each; no rows give no rows. Other columns are ignored.
    """
    spark, vector = embeddings.sparkSession, F.col(vector_column).cast("array<double>")
    schema = f"`{id_column}` {dict(embeddings.dtypes)[id_column]}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    path = scratch_path(spark, "vectors")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    embeddings.where(usable & (F.size(vector_column) > 0)).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).write.parquet(path)
    vectors = spark.read.parquet(path)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths["length"], lengths["count"]
    vectors = vectors.where(F.size("vector") == size)

    sums = _summed(vectors, lambda x: x.sum(axis=0), "long")
    whole, rest = sums // n, sums % n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def product(columns: np.ndarray) -> np.ndarray:
        return _summed(vectors, lambda x: (centred(x).T @ (centred(x) @ columns)).ravel(), "double").reshape(columns.shape) / n

    variance = float(_summed(vectors, lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0]) / n
    values, axes = leading_eigenpairs(product, size, components)
    real = values > 64 * size * np.finfo(float).eps * max(values[0], 0)
    values, axes = values[real], axes[:, real]
    if not len(values):
        return spark.createDataFrame([], schema)
    axes = axes / np.sqrt(values)
    mean = _summed(vectors, lambda x: (centred(x) @ axes).sum(axis=0), "double") / n

    def moments(x: np.ndarray) -> np.ndarray:
        found = centred(x) @ axes - mean
        return (found.T @ found).ravel()

    error = float(np.abs(_summed(vectors, moments, "double").reshape(len(values), -1) / n - np.eye(len(values))).max())
    explained = values / variance
    rest_squared = sum(int(r) ** 2 for r in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            own = x - whole
            # Sums of squares in Python's integers where 64 bits may not do.
            exact = own if np.abs(own).max(initial=0) < 1 << 26 else own.astype(object)
            squares, mixed = (exact * exact).sum(axis=1).tolist(), (own.astype(object) @ rest.astype(object)).tolist()
            deviation = [n * (n * a - 2 * b) + rest_squared for a, b in zip(squares, mixed)]
            found, k = centred(x) @ axes, len(values)
            cuts = pa.array(np.arange(len(batch) + 1) * k, pa.int32())
            columns = [
                batch["id"], pa.array([n] * len(batch), pa.int64()), pa.array(deviation, pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(cuts, pa.array(found.ravel())), pa.ListArray.from_arrays(cuts, pa.array(np.tile(explained, len(batch)))),
                pa.array([error] * len(batch), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
