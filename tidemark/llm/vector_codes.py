"""Compress vectors to one code per part, by codebooks that are trained on all of them in whole numbers.

Each part of the vectors is kept in flat blocks: sorted along a Hilbert curve, so that a
block's members lie close together, with the block's smallest box and its sums. In every
round the distances from a box to the codebook's entries tell which entries can be nearest to any
member. If only one can, the whole block goes to it by its stored sums. Otherwise
exact distances are computed to this shortlist alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vectors import finite_vectors, integer_matrix, summed
from tidemark.operators.util import broadcast_if_small

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
BLOCK = 32  # vectors

FRAME = "vec_id array<long>, label array<string>, points binary, places binary, boxes binary, sums binary"


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors in whole numbers, small enough for squared distances to stay exact in floating point."""
    dims = len(vectors[0])
    if not dims or dims % parts:
        raise ValueError(f"vectors of {dims} components don't have {parts} equal parts")
    return integer_matrix(vectors, SCALE, math.isqrt((1 << 51) * parts // dims))


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of each part's points along a Hilbert curve. ``points`` is (parts, points, dimensions).

    Coordinates are rounded to as many bits as fit a 64-bit key; of more than 64 dimensions the first 64 count.
    """
    x = np.moveaxis(points[..., :64], 2, 0).astype(np.float64)
    dims = len(x)
    bits = min(16, 64 // dims)
    low = x.min(axis=2, keepdims=True)
    spread = np.maximum(x.max(axis=2, keepdims=True) - low, 1)
    x = ((x - low) * ((1 << bits) - 1) / spread).astype(np.uint64)
    # Turn coordinates into the curve's own axes, from the highest bit down, then into Gray code.
    for k in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << k), np.uint64((1 << k) - 1)
        for i in range(dims):
            swap = np.where(x[i] & bit, 0, (x[0] ^ x[i]) & below).astype(np.uint64)
            x[0] ^= np.where(x[i] & bit, below, swap).astype(np.uint64)
            if i:
                x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint64(1 << k), np.uint64((1 << k) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << np.uint64(1) | (x[i] >> np.uint64(k) & np.uint64(1))
    return np.argsort(key, axis=1, kind="stable")


def block_frame(vectors: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """Flat blocks of all parts: sorted points, each one's place in ``vectors``, boxes and sums. The last block repeats its last point."""
    points = np.moveaxis(vectors.reshape(len(vectors), parts, -1), 1, 0)
    places = hilbert_order(points)
    full = np.pad(places, ((0, 0), (0, -len(vectors) % BLOCK)), mode="edge")
    points = np.take_along_axis(points, full[..., None], axis=1)
    blocks = points.reshape(parts, -1, BLOCK, points.shape[2])
    own = (np.arange(full.shape[1]) < len(vectors)).reshape(1, -1, BLOCK, 1)
    boxes = np.stack([blocks.min(axis=2), blocks.max(axis=2)])
    return {"points": points.astype(np.int32), "places": places.astype(np.int32), "boxes": boxes.astype(np.int32), "sums": (blocks * own).sum(axis=2)}


def nearest(points: np.ndarray, boxes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest codebook entry (the lower of equals), and which blocks were decided by their box."""
    low, high = boxes[:, :, None, :].astype(np.float64)  # (blocks, 1, dimensions)
    closest = (np.maximum(np.maximum(low - book, book - high), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(book - low), np.abs(high - book)) ** 2).sum(axis=2)
    possible = closest <= farthest.min(axis=1, keepdims=True)
    count = possible.sum(axis=1)
    codes = np.repeat(possible.argmax(axis=1)[:, None], BLOCK, axis=1)
    blocks = points.reshape(len(codes), BLOCK, -1)
    for n in np.unique(count[count > 1]):
        some = np.flatnonzero(count == n)
        entries = np.nonzero(possible[some])[1].reshape(-1, n)
        short = book[entries]
        ahead = (short**2).sum(axis=2)[:, None, :] - 2 * (blocks[some].astype(np.float64) @ short.transpose(0, 2, 1))
        codes[some] = np.take_along_axis(entries, ahead.argmin(axis=2), axis=1)
    return codes, count == 1


def _frames(rows: DataFrame, parts: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            frame = {k: pa.array([v.tobytes()], pa.binary()) for k, v in block_frame(whole_numbers(batch.column(2), parts), parts).items()}
            whole = pa.array([0, len(batch)], pa.int32())
            names = {"vec_id": pa.ListArray.from_arrays(whole, batch.column(0)), "label": pa.ListArray.from_arrays(whole, batch.column(1))}
            yield pa.RecordBatch.from_pydict(names | frame)

    return rows.select("vec_id", "label", "vector").mapInArrow(pack, FRAME)


def _unpacked(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per frame its ids and labels, and arrays: points, places, boxes and sums, all by part."""
    for batch in batches:
        for i in range(len(batch)):
            names = {k: batch.column(k)[i].values for k in ("vec_id", "label")}
            points, places, boxes = (np.frombuffer(batch.column(k)[i].as_buffer(), np.int32) for k in ("points", "places", "boxes"))
            n = -(-len(names["vec_id"]) // BLOCK)
            sums = np.frombuffer(batch.column("sums")[i].as_buffer(), np.int64).reshape(parts, n, -1)
            yield names, points.reshape(parts, n * BLOCK, -1), places.reshape(parts, -1), boxes.reshape(2, parts, n, -1), sums


def updated(frames: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, dims = books.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((parts, entries, dims + 1), np.int64)
        for names, points, _, boxes, sums in _unpacked(batches, parts):
            n = len(names["vec_id"])
            members = np.full(sums.shape[1], BLOCK)
            members[-1] -= -n % BLOCK
            for p in range(parts):
                codes, whole = nearest(points[p], boxes[:, p], books[p].astype(np.float64))
                np.add.at(total[p], codes[whole, 0], np.column_stack([sums[p, whole], members[whole]]))
                single = np.repeat(~whole, BLOCK)[:n]
                member = codes.ravel()[:n][single] == np.arange(entries)[:, None]
                own = points[p, :n][single]
                total[p] += (member.astype(np.float64) @ np.column_stack([own, np.ones(len(own))])).astype(np.int64)
        return total

    total = summed(frames, partial, np.int64).reshape(parts, entries, dims + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def _codes(frames: DataFrame, books: np.ndarray) -> DataFrame:
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, points, places, boxes, _ in _unpacked(batches, parts):
            n = len(names["vec_id"])
            codes, error = np.zeros((n, parts), np.uint8), np.zeros(n, np.int64)
            for p in range(parts):
                own = nearest(points[p], boxes[:, p], books[p].astype(np.float64))[0].ravel()[:n]
                codes[places[p], p] = own
                error[places[p]] += ((points[p, :n] - books[p][own]) ** 2).sum(axis=1)
            text = codes.tobytes().hex()
            code = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            yield pa.RecordBatch.from_pydict({**names, "code": pa.array(code, pa.string()), "error": pa.array(error)})

    return frames.mapInArrow(assign, "vec_id long, label string, code string, error long")


def compress_vectors(
    table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts, entries, components) that give back an approximation of each.

    Components become ``floor(4096 * x)``. Codebooks start as the parts of the vectors with
    the smallest ids and are trained for ``rounds`` over all vectors; of equally near entries the lower one is taken.

    One row per vector: ``vec_id``; ``label`` as text; ``code``, two hexadecimal digits for each part; ``error``, its squared
    distance from what the code stands for; ``label_error``, the sum of ``error`` over the vectors with
    its label, nulls together. Vectors that are null or hold a null or non-finite component are left out; repeated rows
    count each; null ids come last. With fewer vectors than ``entries`` the codebooks are as many. Without any vector there
    are no rows and the codebooks are empty. Vectors of different lengths, of a length without equal parts or with components too
    large for exact sums raise an error.
    """
    rows = finite_vectors(table, vector).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return rows.select("vec_id", "label", *[F.lit(None).cast(t).alias(c) for c, t in (("code", "string"), ("error", "long"), ("label_error", "long"))]), np.zeros((parts, 0, 0), np.int64)
    books = np.moveaxis(whole_numbers(pa.array([r["vector"] for r in first]), parts).reshape(len(first), parts, -1), 1, 0)
    frames = _frames(rows, parts).checkpoint()
    for _ in range(rounds):
        books = updated(frames, books)
    codes = _codes(frames, books).checkpoint()
    errors = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    out = codes.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
    return out, books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components, in order of part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
