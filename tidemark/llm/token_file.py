"""Token ids in compressed blocks: an adaptive range coder that mixes order-0 to order-2 predictions.

A frame holds the ids of whole documents, cut into blocks of ``BLOCK`` ids.
Each block is coded from a fresh model and carries a CRC-32 of its ids, so a
block can be read, checked or lost alone. All blocks of a frame are coded side
by side, one id of each per step, as numpy vectors.

A frame begins with how often it holds each id, which is every block's order-0
prediction. On top of it, each block learns as it goes: the id that last followed the two
ids before (order 2) and the one that last followed the id before (order 1) get shares
of the range next to the order-0 part, each by how often such guesses came true in this
block. Only integers and correctly rounded operations are used, so any machine decodes the same.

Frame layout, little-endian: ``TIDS``, version (1 byte), 3 zero bytes, number of
ids (8 bytes), ids a block (4), number of blocks (4), length of the id table (4); the table, 65,536
shares of 4 bytes, deflated; for each block its length in bytes (4) and the CRC-32 of its ids as
unsigned 32-bit integers (4); then the blocks' bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import speculative_encoder
from tidemark.llm.words import text_slices

BLOCK = 2048
FRAME_IDS = 4 << 20  # a frame ends with the document that reaches this
END_OF_DOCUMENT = 2
HEADER = struct.Struct("<4sB3xQIII")
VERSION = 2

CONTEXT_BITS = 10
FLOOR = 1 << 20  # the sum of all ids' order-0 shares
LEVELS = 64  # of trust in a guess, from 19 to 1 down by 12% each
FIRST_LEVEL = 45
RIGHT, WRONG = 0.3, 0.4  # how far the chance of a guess moves up or down

FRAME = "part int, frame int, first long, data binary, doc_ids array<long>, n_tokens array<long>"
SPANS = "doc_id long, start long, n_tokens long, ids_crc32 long"
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)


def id_shares(ids: np.ndarray) -> np.ndarray:
    """Each id's share of ``FLOOR`` by how often it occurs; one at least for those that do."""
    count = np.bincount(ids, minlength=1 << 16)
    shares = (count > 0) + count * (FLOOR - np.count_nonzero(count)) // max(len(ids), 1)
    shares[count.argmax()] += FLOOR - shares.sum()
    return shares


def trust_levels() -> tuple[np.ndarray, np.ndarray]:
    """The share of each level, and the level that follows it after a wrong guess and (``LEVELS`` on) after a right one."""
    odds = np.multiply.accumulate(np.append(19.0, np.full(LEVELS - 1, 0.88)))
    chance = odds / (1 + odds)
    after = np.concatenate([chance * (1 - WRONG), chance + (1 - chance) * RIGHT])
    return (FLOOR * odds).astype(np.int64), np.minimum(np.searchsorted(-chance, -after), LEVELS - 1)


class Model:
    """Each block's shares of the range for its next id: order 1's guess, then order 2's, then all ids by frequency.

    A context's entry holds the id that last followed it, times ``LEVELS``, and how far that guess is trusted.
    """

    def __init__(self, n: int, shares: np.ndarray):
        self.shares, self.begin = shares, np.cumsum(shares) - shares
        self.trust, self.next = trust_levels()
        self.table = np.arange(2 * n).reshape(2, n) << CONTEXT_BITS
        self.entries = np.full(2 * n << CONTEXT_BITS, FIRST_LEVEL, np.int32)
        self.last, self.context = np.zeros(n, np.int64), np.zeros((2, n), np.int64)
        self._predict()

    def _predict(self) -> None:
        self.at = self.table + (self.context & ((1 << CONTEXT_BITS) - 1))
        entry = self.entries[self.at]
        self.level, self.guess = entry & (LEVELS - 1), entry >> LEVELS.bit_length() - 1
        one, two = self.trust[self.level]
        same = self.guess[0] == self.guess[1]
        self.one = one + two * same  # a guess that both make has one place
        self.guessed = one + two
        self.total = self.guessed + FLOOR

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each block's id begins in the range, and its share."""
        begin, share = self.guessed + self.begin[ids], self.shares[ids]
        one, two = self.right = self.guess == ids
        np.copyto(begin, self.one, where=two)
        np.copyto(share, self.guessed - self.one, where=two)
        np.copyto(begin, 0, where=one)
        np.copyto(share, self.one, where=one)
        return begin, share

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids just coded, whose ``span`` was asked for last, and predict the next."""
        self.entries[self.at] = ids * LEVELS + self.next[self.level + self.right * LEVELS]
        mixed = ids * 40503
        self.context[0], self.context[1] = mixed >> 4, (mixed + self.last * 30011) >> 4
        self.last = ids
        self._predict()


def unit_of(size: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The part of the range that one share gets: a quotient rounded down, by a faster division than that of integers."""
    return (size * (1 - 2.0**-50) / total).astype(np.uint64)


def shares_before(distance: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """``distance // unit``, exactly, likewise."""
    out = (distance / unit.astype(np.float64)).astype(np.int64)
    rest = (distance - out.astype(np.uint64) * unit).view(np.int64)
    return out + (rest >= unit.view(np.int64)) - (rest < 0)


def narrow(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose range is so small that its upper word is written, and the ranges, cut where they would cross a word."""
    small = size <= LOW_WORD
    return small, np.where(small, np.minimum(size, (LOW_WORD ^ (low & LOW_WORD)) + np.uint64(1)), size)


def compress(ids: np.ndarray) -> bytes:
    """A frame of token ids below 65,536."""
    steps = max(1, min(BLOCK, len(ids)))
    n = -(-len(ids) // steps)
    grid = np.zeros(n * steps, np.uint16)
    grid[: len(ids)] = ids
    by_step = np.ascontiguousarray(grid.reshape(n, steps).T)
    shares = id_shares(grid)
    model, low, size = Model(n, shares), np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
    words, written = np.zeros((steps + 2, n), np.uint32), np.ones((steps + 2, n), dtype=bool)
    for k in range(steps if n else 0):
        own = by_step[k].astype(np.int64)
        begin, share = model.span(own)
        unit = unit_of(size, model.total)
        low += unit * begin.astype(np.uint64)
        small, size = narrow(low, unit * share.astype(np.uint64))
        words[k], written[k] = low >> WORD, small
        shift = small * WORD
        low, size = low << shift, size << shift
        model.learn(own)
    words[steps], words[steps + 1] = low >> WORD, low & LOW_WORD
    lengths = written.sum(axis=0) * 4
    data = words.T[written.T].astype("<u4").tobytes()
    crc = [zlib.crc32(ids[i * steps : (i + 1) * steps].astype("<u4").tobytes()) for i in range(n)]
    table = zlib.compress(shares.astype("<u4").tobytes())
    return HEADER.pack(b"TIDS", VERSION, len(ids), steps, n, len(table)) + table + np.array([lengths, crc]).T.astype("<u4").tobytes() + data


def decompress(frame: bytes) -> np.ndarray:
    """The ids of a frame; raises ``ValueError`` if a block is damaged."""
    magic, version, total, steps, n, table = HEADER.unpack_from(frame)
    if magic != b"TIDS" or version != VERSION:
        raise ValueError("not a frame of token ids")
    shares = np.frombuffer(zlib.decompress(frame[HEADER.size : HEADER.size + table]), "<u4").astype(np.int64)
    id_at = np.repeat(np.arange(len(shares), dtype=np.uint16), shares)  # the id that each order-0 share belongs to
    blocks = HEADER.size + table
    lengths, crc = np.frombuffer(frame, "<u4", 2 * n, blocks).reshape(n, 2).astype(np.int64).T
    words = np.frombuffer(frame, "<u4", offset=blocks + 8 * n).astype(np.uint64)
    words = np.append(words, np.zeros(2, np.uint64))
    at = (np.cumsum(lengths) - lengths) // 4
    end = len(words) - 1
    by_step = np.zeros((steps, n), np.uint16)
    model, low, size = Model(n, shares), np.zeros(n, np.uint64), np.full(n, ~np.uint64(0))
    code = words[np.minimum(at, end)] << WORD | words[np.minimum(at + 1, end)]
    at = at + 2
    for k in range(steps if n else 0):
        unit = unit_of(size, model.total)
        target = shares_before(code - low, unit)
        own = id_at[np.clip(target - model.guessed, 0, FLOOR - 1)]  # only damaged bytes lead beyond
        own = np.where(target < model.one, model.guess[0], np.where(target < model.guessed, model.guess[1], own))
        begin, share = model.span(own)
        low += unit * begin.astype(np.uint64)
        small, size = narrow(low, unit * share.astype(np.uint64))
        shift = small * WORD
        low, size = low << shift, np.maximum(size << shift, LOW_WORD)
        code = np.where(small, code << WORD | words[np.minimum(at, end)], code)
        at += small
        by_step[k] = own
        model.learn(own)
    ids = by_step.T.ravel()[:total]
    for i, want in enumerate(crc.tolist()):
        if zlib.crc32(ids[i * steps : (i + 1) * steps].astype("<u4").tobytes()) != want:
            raise ValueError(f"block {i} of a token file is damaged")
    return ids


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = END_OF_DOCUMENT, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each and write frames in ascending order of ``doc_id``.

    Each Parquet file under ``path`` holds one range of ids. Rows of equal
    ``doc_id`` are ordered by text; null ids come first; a null text counts as empty.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = speculative_encoder(vocabulary), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        doc_ids: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        count = 0

        def frame() -> pa.RecordBatch:
            nonlocal first, count
            every = np.concatenate(ids)
            columns = [[part], [count], [first], [compress(every)], [pa.concat_arrays(doc_ids).to_pylist()], [np.concatenate(sizes)]]
            first, count = first + len(every), count + 1
            for x in (ids, doc_ids, sizes):
                x.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        names = ["part", "frame", "first", "data", "doc_ids", "n_tokens"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for a, b, words in text_slices(batch.column(1)):
                own, at = encoder.encode_documents(words)
                ids.append(np.insert(own, at[1:], end_id))
                doc_ids.append(batch.column(0).slice(a, b - a))
                sizes.append(np.diff(at) + 1)
                if sum(map(len, ids)) >= FRAME_IDS:
                    yield frame()
        if ids:
            yield frame()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(frames, FRAME).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``, from their decoded ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the CRC-32 of these as little-endian
    unsigned 32-bit integers. A damaged block ends the read with an error.
    The driver sees one number for each file.
    """
    frames = spark.read.schema(FRAME).parquet(path)
    sizes = frames.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before, total = {}, 0
    for part, n in sorted((r["part"], r["n"]) for r in sizes.collect()):
        before[part], total = total, total + n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in ("part", "first", "data", "doc_ids", "n_tokens")}
                ids = decompress(row["data"].as_py()).astype("<u4")
                sizes = row["n_tokens"].values.to_numpy()
                at = np.concatenate([[0], np.cumsum(sizes)])
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                start = at[:-1] + before[row["part"].as_py()] + row["first"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(start), pa.array(sizes), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return frames.select("part", "first", "data", "doc_ids", "n_tokens").mapInArrow(documents, SPANS)
