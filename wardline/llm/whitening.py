"""Whitening of embeddings: their strongest components, each scaled to unit variance and uncorrelated.

The components are eigenvectors of the covariance, found by the Jacobi-Davidson
method.  The covariance is never built: each of its products with a few
directions is one distributed pass over the centred vectors.  A pass serves all
components still sought.  Everything else has the size of a few vectors and runs
on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .tables import read_corpus, stored
from .vectors import LARGEST, matrix, total, usable, whole_numbers

COMPONENTS = 4
#: Passes spent on a correction before the subspace takes it in.
INNER_STEPS = 3
#: A subspace that reaches ``MOST_DIRECTIONS`` goes on with its best ``KEPT_DIRECTIONS``.
MOST_DIRECTIONS, KEPT_DIRECTIONS = 40, 16
#: After this many corrections the residual may be twice as large with each further one, so that rounding can't keep the search going.
PATIENCE = 60

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """For each column ``b`` of ``right``, the ``x`` with the least residual of ``A x = b`` after some steps from zero.

    ``product`` applies the symmetric ``A`` of each column to all columns at once.
    """
    size = np.linalg.norm(right, axis=0)
    basis = [right / np.maximum(size, np.finfo(float).tiny)]
    inner = np.zeros((right.shape[1], steps + 1, steps))
    for step in range(steps):
        new = product(basis[-1])
        for _ in range(2):
            for at, direction in enumerate(basis):
                along = (direction * new).sum(axis=0)
                inner[:, at, step] += along
                new = new - direction * along
        inner[:, step + 1, step] = length = np.linalg.norm(new, axis=0)
        basis.append(new / np.maximum(length, np.finfo(float).tiny))
    columns = []
    for column, (small, norm) in enumerate(zip(inner, size, strict=True)):
        weights = np.linalg.lstsq(small, norm * np.eye(steps + 1)[0], rcond=None)[0]
        columns.append(np.stack([b[:, column] for b in basis[:steps]], axis=1) @ weights)
    return np.stack(columns, axis=1)


def new_directions(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal ``known``; no columns if it adds nothing."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        found = found - known @ (known.T @ found)
        left, sizes, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, sizes > 1e-10]
    return found


def largest_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    The subspace gives its best approximations (Rayleigh-Ritz).  One whose
    residual has reached double precision is locked.  For the others a correction
    is sought among the directions orthogonal to all approximations.  The search
    ends when ``count`` are locked and the subspace holds nothing larger.
    """
    count = min(count, size)
    start = np.random.default_rng(0).normal(size=(size, min(size, 2 * count)))
    space = np.linalg.qr(start)[0]
    images = product(space)
    values, locked, corrections = np.zeros(0), np.zeros((size, 0)), 0
    while True:
        near, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        near, turn = near[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        residuals = images - space * near
        precision = size * np.finfo(float).eps * max([0.0, *near, *values]) * 2.0 ** max(0, corrections - PATIENCE)
        sought = max(1, count - len(values))
        full = space.shape[1] + locked.shape[1] == size  # nothing is left to correct with
        done = (np.linalg.norm(residuals, axis=0) <= precision) | full
        done[sought:] = False
        values, locked = np.append(values, near[done]), np.hstack([locked, space[:, done]])
        space, images, near, residuals = space[:, ~done], images[:, ~done], near[~done], residuals[:, ~done]
        if len(values) >= count and (not len(near) or near[0] <= np.sort(values)[-count]):
            best = np.argsort(-values, kind="stable")[:count]
            return values[best], locked[:, best]
        sought = max(1, count - len(values))
        if space.shape[1] + sought > MOST_DIRECTIONS:
            space, images = space[:, :KEPT_DIRECTIONS], images[:, :KEPT_DIRECTIONS]
        fixed, shift = np.hstack([locked, space[:, :sought]]), near[:sought]

        def projected(block: np.ndarray, fixed: np.ndarray = fixed) -> np.ndarray:
            return block - fixed @ (fixed.T @ block)

        correction = minres(lambda block, shift=shift, project=projected: project(product(block) - block * shift),
                            -projected(residuals[:, :sought]), INNER_STEPS)
        added = new_directions(correction, np.hstack([locked, space]))
        if not added.shape[1]:
            added = new_directions(np.random.default_rng(corrections).normal(size=(size, 1)), np.hstack([locked, space]))
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])
        corrections += 1


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The usable rows of ``vectors`` projected on the strongest components of their whole-number vectors.

    Components ``x`` of an embedding count as ``floor(256 * x)``.  The covariance
    is that of the distinct vectors, ``n`` in number.  One row comes back per row
    and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n``,
    ``deviation`` (the sum over dimensions of ``(n * x - S)**2``, ``S`` being the
    sum over the distinct vectors; NULL if too large for a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of ``whitened`` is from the identity at most).

    Unusable vectors (see ``vectors.usable``) are left out, and so are components
    without variance: a table of equal vectors gives no rows.  Repeated rows are
    each returned, and other columns are ignored.
    """
    kept = usable(vectors).select("vec_id", "embedding")
    scaled = f"CAST(floor(greatest(least(256 * double(x), {LARGEST}D), -{LARGEST}D)) AS INT)"
    distinct = stored(kept.selectExpr(f"transform(embedding, x -> {scaled}) AS x").distinct(), "distinct-vectors")
    n, first = distinct.count(), distinct.first()
    size = len(first.x) if first else 0
    sums = total(distinct, lambda x: x.sum(axis=0, dtype=np.int64), (size,), int)
    mean = sums / max(n, 1)
    variance = total(distinct, lambda x: ((x - mean) ** 2).sum(axis=0), (size,), float).sum() / max(n, 1)

    def product(block: np.ndarray) -> np.ndarray:
        def passed(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return total(distinct, passed, block.shape, float) / n

    values, axes = largest_eigenpairs(product, size, components) if variance else (np.zeros(0), np.zeros((size, 0)))
    real = values > size * np.finfo(float).eps * variance
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes
        return white.T @ white

    count = len(values)
    error = abs(total(distinct, spread, (count, count), float) / n - np.eye(count)).max() if count else 0.0

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = whole_numbers(matrix(batch["embedding"]))
            row = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(row)),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(row), n),
                "deviation": pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(row)),
                "whitened": ((x - mean) @ axes).ravel(),
                "explained": np.tile(values / variance, len(x)),
                "identity_error": np.full(len(row), error)})

    named = {"component": T.IntegerType(), "n": T.LongType(), "deviation": T.LongType(), "whitened": T.DoubleType(),
             "explained": T.DoubleType(), "identity_error": T.DoubleType()}
    return kept.mapInArrow(compute, T.StructType([kept.schema["vec_id"], *(T.StructField(*f) for f in named.items())]))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact sum of ``(n * x - S)**2`` for each row of ``x``, None where a long can't hold it."""
    longest = n * float(abs(x).max()) + float(abs(sums).max())
    kind = np.int64 if longest ** 2 * x.shape[1] < 2 ** 62 else object  # else Python's unbounded integers
    found = ((n * x.astype(kind) - sums.astype(kind)) ** 2).sum(axis=1)
    return [int(v) if v < 2 ** 63 else None for v in found]


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their four strongest components."""
    return whiten(read_corpus(spark, root, "embeddings"))
