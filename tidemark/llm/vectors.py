"""Tables of vectors as numpy matrices of integers, and sums over all their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMBINERS = 16  # tasks that add up the partial sums of all others


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null and holds only finite numbers."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col(vector).isNotNull() & finite)


def integer_matrix(vectors: pa.Array, scale: int, most: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, a row for each vector.

    Raises ``ValueError`` if vectors differ in length or a result exceeds ``most``, which the sums to come could not hold.
    """
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(np.unique(sizes)) > 1:
        raise ValueError("vectors differ in length")
    out = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64)).reshape(len(vectors), -1)
    if out.size and np.abs(out).max() > most:
        raise ValueError(f"a vector has a component beyond {most / scale}")
    return out.astype(np.int64)


def summed(frames: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], kind: type) -> np.ndarray:
    """The sum, as a flat array of ``kind``, of what ``partial`` makes of each task's part of ``frames``.

    Partial sums meet in a few tasks first, so the driver gets at most ``COMBINERS`` arrays.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"data": pa.array([np.ascontiguousarray(partial(batches), kind).tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                own = np.frombuffer(value.as_py(), kind)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"data": pa.array([total.tobytes()], pa.binary())})

    parts = frames.mapInArrow(each, "data binary").repartition(COMBINERS).mapInArrow(add, "data binary").collect()
    return np.sum([np.frombuffer(r["data"], kind) for r in parts], axis=0)
