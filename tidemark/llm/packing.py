"""Pack tokenised documents into fixed-length sequences, shortest pack first over the length histogram.

Documents are cut into full sequences and one shorter rest. Only the histogram
of piece lengths, which has at most one bin per possible length, is packed:
lengths are placed longest first, each into the emptiest packs with room, and
all packs alike are handled as one pattern with a count. Every piece then finds
its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import speculative_encoder
from tidemark.llm.words import text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, _task long, _rank long"
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths in a sequence, in order) and how many sequences follow each.

    ``counts`` has the number of pieces of each length. Lengths are placed
    longest first, each piece into the pack that holds least. Where not even
    that one has room, new packs open, filled with as many of the length as fit.
    """
    packs: list[tuple[int, int, tuple[int, ...], int]] = []  # heap: tokens held, age, pattern, number of such packs
    age = itertools.count()
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and packs[0][0] + length <= size:
                held, _, pattern, n = heapq.heappop(packs)
                if n > left:
                    heapq.heappush(packs, (held, next(age), pattern, n - left))
                n, pattern = min(n, left), (*pattern, length)
                left -= n
            else:
                each = min(size // length, left)
                n, pattern = left // each, (length,) * each
                left -= n * each
            heapq.heappush(packs, (sum(pattern), next(age), pattern, n))
    return [(pattern, n) for _, _, pattern, n in sorted(packs)]


class Places:
    """Where the pieces of each length go: runs of ranks, each with its first sequence and its offset there."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]], size: int):
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        given: dict[int, int] = defaultdict(int)
        sequence = 0
        for pattern, n in patterns:
            offset = 0
            for length in pattern:
                runs[length].append((given[length], sequence, offset))
                given[length] += n
                offset += length
            sequence += n
        self.runs = {length: np.array(r, dtype=np.int64).T for length, r in runs.items()}

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.zeros((2, len(length)), dtype=np.int64)
        order = np.argsort(length, kind="stable")
        lengths, begin = np.unique(length[order], return_index=True)
        for own, at in zip(lengths.tolist(), np.split(order, begin[1:]), strict=True):
            first, to, offsets = self.runs[own]
            k = np.searchsorted(first, rank[at], side="right") - 1
            sequence[at], offset[at] = to[k] + rank[at] - first[k], offsets[k]
        return sequence, offset


def cut_documents(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """Pieces of every document with their rank among pieces of that length in the same task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = speculative_encoder(vocabulary), np.zeros(size + 1, np.int64), None
        for batch in batches:
            task = batch.column(2)[0].as_py() if task is None and len(batch) else task
            for a, b, words in text_slices(batch.column(1)):
                ids, at = encoder.encode_documents(words)
                tokens = np.diff(at) + 1
                pieces = -(-tokens // size)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - (np.cumsum(pieces) - pieces)[doc]) * size
                length = np.minimum(tokens[doc] - start, size)
                crc = []
                for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True):
                    own = ids[at[d] + s : min(at[d] + s + n, at[d + 1])].astype("<u4")
                    if len(own) < n:
                        own = np.append(own, np.uint32(end_id))
                    crc.append(zlib.crc32(own.tobytes()))
                order = np.argsort(length, kind="stable")
                by_length = length[order]
                rank = np.empty_like(length)
                rank[order] = np.arange(len(length)) - np.searchsorted(by_length, by_length) + seen[by_length]
                seen += np.bincount(length, minlength=size + 1)
                columns = [start, length, crc, tokens[doc], np.full(len(doc), task), rank]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in columns)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "_task", "_rank"],
                )

    rows = docs.select("doc_id", "text", F.spark_partition_id().cast("long").alias("_task"))
    return rows.mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens; one row per piece.

    A document's tokens are its text's ids followed by ``end_id``, so that
    an empty or null text is one token long. Every token lies in exactly one
    piece. Columns: ``doc_id``; ``start``, the document's tokens before the
    piece; ``length``; ``ids_crc32`` of the piece's little-endian unsigned
    32-bit ids; ``doc_tokens``; ``sequence_id`` from 0; ``offset`` in that
    sequence, which has no gaps. Repeated rows are packed as often as they occur;
    a null ``doc_id`` is passed through; an empty table gives no rows.

    Ranks come from counts per task and length, not from a sort, so a length
    that a third of all pieces share is no burden. The driver sees the histogram
    (at most ``size`` bins) and the patterns made from it.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = cut_documents(rows, vocabulary, size, end_id).checkpoint()
    per_task = pieces.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = Places(pack_histogram(counts, size), size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (2, 5))
            sequence, offset = places.find(length, rank)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    ranked = pieces.join(first, ["length", "_task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("_first") + F.col("_rank")).alias("_rank")
    )
    return ranked.mapInArrow(place, PLACED)
