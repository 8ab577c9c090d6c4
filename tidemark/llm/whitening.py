"""Whiten vectors: project them on the leading directions of their covariance, each scaled to variance one.

The directions come from Jacobi-Davidson, which never forms the covariance. It only needs
its products with a few directions at a time, and each product is one distributed pass over the centred vectors.
The best directions in the space searched so far (Rayleigh-Ritz) are corrected by solving
projected equations with a few steps of MINRES, all directions side by side so that they share the passes. Directions
whose residual has come down to rounding are locked. The search ends when all are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import finite_vectors, integer_matrix, summed

COMPONENTS = 32
SCALE = 64
LARGEST = 1 << 30
SPARE = 8  # directions searched beyond those asked for
SEARCHED = 256  # directions kept on the driver, at least
INNER_STEPS = 3
TOLERANCE = 4e-15  # times the root of the dimensions: a residual, next to the largest eigenvalue, that is only rounding
FRAME = "vec_id array<long>, vectors binary"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of ``b``; ``apply`` multiplies all columns at once."""
    x, w_old, w, v_old = np.zeros((4, *b.shape))
    gamma = np.linalg.norm(b, axis=0)
    v, eta = b / np.maximum(gamma, 1e-300), gamma
    c_old = c = np.ones(b.shape[1])
    s_old = s = np.zeros(b.shape[1])
    for _ in range(steps):
        new = apply(v)
        delta = (new * v).sum(axis=0)
        new -= delta * v + gamma * v_old
        after = np.linalg.norm(new, axis=0)
        a0 = c * delta - c_old * s * gamma
        a1 = np.maximum(np.hypot(a0, after), 1e-300)
        w_old, w = w, (v - s_old * gamma * w_old - (s * delta + c_old * c * gamma) * w) / a1
        c_old, c, s_old, s = c, a0 / a1, s, after / a1
        x += c * eta * w
        eta = -s * eta
        v_old, v, gamma = v, new / np.maximum(after, 1e-300), after
    return x


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``known``."""
    size = np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    new = new / size
    for _ in range(2):
        for q in known:
            new = new - q @ (q.T @ new)
    left, strength, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, strength > 1e-10]
    for q in known:
        left = left - q @ (q.T @ left)
    return np.linalg.qr(left)[0]


def leading_directions(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix by a block of columns.
    """
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(1).standard_normal((size, min(size, count + SPARE))))
    image = product(basis)
    largest = 0.0
    while True:
        small = basis.T @ image
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, theta[0])
        want = min(count - len(values), len(theta))
        near = min(want + SPARE, len(theta))
        residual = image[:, :near] - basis[:, :near] * theta[:near]
        residual -= locked @ (locked.T @ residual)
        rough = np.linalg.norm(residual[:, :want], axis=0) > TOLERANCE * np.sqrt(size) * largest
        done = int(rough.argmax()) if rough.any() else want
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        open_, shift = residual[:, done:], theta[done:near]
        basis, image = basis[:, done:], image[:, done:]
        known = np.hstack([locked, basis[:, : len(shift)]])

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - known @ (known.T @ x)
            x = product(x) - shift * x
            return x - known @ (known.T @ x)

        if basis.shape[1] > max(SEARCHED, 3 * (count + SPARE)):  # start again from the best
            basis, image = basis[:, : count + SPARE], image[:, : count + SPARE]
        new = orthonormal(minres(projected, -open_, INNER_STEPS), locked, basis)
        if not new.shape[1]:  # the space is exhausted up to rounding
            new = orthonormal(np.random.default_rng(len(values)).standard_normal((size, SPARE)), locked, basis)
        if not new.shape[1]:
            return np.append(values, theta[done:want]), np.hstack([locked, basis[:, : want - done]])
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


def _frames(rows: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                data = integer_matrix(batch.column(1), SCALE, LARGEST).astype(np.int32).tobytes()
                ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_pydict({"vec_id": ids, "vectors": pa.array([data], pa.binary())})

    return rows.select("vec_id", "vector").mapInArrow(pack, FRAME)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            ids = batch.column("vec_id")[i].values
            yield ids, np.frombuffer(batch.column("vectors")[i].as_buffer(), np.int32).reshape(len(ids), -1).astype(np.int64)


class Centre:
    """The mean of all vectors, kept as whole number and rest so that centring loses nothing."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums
        self.whole = sums // n
        self.rest = (sums - self.whole * n) / n

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sums of ``(n * x - S) ** 2`` over each vector's components; null beyond 64 bits."""
        apart = vectors * self.n - self.sums
        if apart.size and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2.0**63:
            apart = apart.astype(object)
        return [d if d < 1 << 63 else None for d in (apart**2).sum(axis=1).tolist()]


def whiten_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of all vectors, numbered from 1 by falling variance.

    Vectors become whole numbers ``x = floor(64 * c)``. One row per vector and component: ``vec_id``;
    ``component``; ``n``, the number of vectors; ``deviation``, the sum over dimensions of ``(n * x - S) ** 2`` with ``S`` the sum
    of all ``x`` (null if it exceeds 64 bits); ``whitened``; ``explained``, the component's share of all variance;
    ``identity_error``, how far the covariance of the whitened values is from the identity.

    Vectors that are null or hold a null or non-finite component are left out; repeated rows count each. Directions without variance
    can't be scaled and have no rows, so equal vectors give none. Without any vector there are no rows.
    Vectors of different lengths or with components beyond 2**24 raise an error.
    """
    rows = finite_vectors(table, vector).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    nothing = rows.sparkSession.createDataFrame([], WHITENED)
    first = rows.select(F.size("vector").alias("size")).first()
    if first is None or not first["size"]:
        return nothing
    size = first["size"]
    frames = _frames(rows).checkpoint()

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size + 1, np.int64)
        for ids, x in _matrices(batches):
            total += np.append(x.sum(axis=0), len(ids))
        return total

    *sums, n = summed(frames, moments, np.int64).tolist()
    centre = Centre(n, np.array(sums))

    def times(q: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum((x.T @ (x @ q) for x in (centre(v) for _, v in _matrices(batches))), np.zeros(q.shape))

        return summed(frames, partial, np.float64).reshape(q.shape) / n

    def squares(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return np.array([sum((centre(v) ** 2).sum() for _, v in _matrices(batches))])

    variance = summed(frames, squares, np.float64)[0] / n
    if not variance:
        return nothing
    values, directions = leading_directions(times, size, min(components, size))
    some = values > 1e-12 * values[0]
    values, directions = values[some], directions[:, some] / np.sqrt(values[some])

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(values) + 1, len(values)))
        for _, v in _matrices(batches):
            z = centre(v) @ directions
            total += np.vstack([z.T @ z, z.sum(axis=0)])
        return total

    total = summed(frames, products, np.float64).reshape(-1, len(values)) / n
    identity_error = float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for ids, v in _matrices(batches):
            for a in range(0, len(ids), 1024):
                own = v[a : a + 1024]
                every = pa.array(np.repeat(np.arange(len(own)), k))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": ids[a : a + 1024].take(every),
                        "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(own))),
                        "n": pa.array(np.full(len(every), n)),
                        "deviation": pa.array(centre.deviations(own), pa.int64()).take(every),
                        "whitened": pa.array((centre(own) @ directions).ravel()),
                        "explained": pa.array(np.tile(values / variance, len(own))),
                        "identity_error": pa.array(np.full(len(every), identity_error)),
                    }
                )

    return frames.mapInArrow(project, WHITENED)
