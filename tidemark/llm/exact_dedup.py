"""Exact duplicates by recipes of content-defined chunks.

Texts, lower-cased from A to Z, are cut where their own bytes say so, which
gives equal texts equal chunks. Each different chunk travels once per task to
verify that its 64-bit hash names one content only. Documents are then compared
by their recipes, the ordered lists of chunk identifiers, so that long texts
are never grouped, sorted or joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import content_key
from tidemark.llm.words import hash_spans, ragged, slices, text_bytes

CUT_BITS = 10  # one place in 1024 is a cut
LEAST_BYTES = 128
MOST_BYTES = 16384

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # changes A to Z only


def chunk_spans(data: np.ndarray, doc_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all chunks of the documents in ``data`` (8 more bytes follow them), and where each document's begin."""
    n = int(doc_bytes[-1])
    eight = np.ndarray(n, dtype="<u8", buffer=data, strides=(1,))
    cut = np.flatnonzero((eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CUT_BITS) == 0) + 8
    begin, end = (doc_bytes[np.searchsorted(doc_bytes, cut - 8, side="right") - k] for k in (1, 0))
    cut, begin = cut[cut < end], begin[cut < end]  # first of all, so that no window with a neighbour's bytes displaces a document's own
    cut = cut[(np.diff(cut, prepend=-LEAST_BYTES) >= LEAST_BYTES) & (cut - begin >= LEAST_BYTES)]  # a run of equal windows cuts once
    starts = np.unique(np.concatenate([doc_bytes[:-1][np.diff(doc_bytes) > 0], cut]))
    size = np.diff(starts, append=n)
    parts = -(-size // MOST_BYTES)
    first = np.cumsum(parts) - parts
    starts = np.repeat(starts, parts) + (ragged(first, parts) - np.repeat(first, parts)) * MOST_BYTES
    return starts, np.append(starts[1:], n)[: len(starts)], np.searchsorted(starts, doc_bytes)


def _chunked(texts: pa.Array) -> Iterator[tuple[int, int, bytes, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]]:
    raw, at = text_bytes(texts)
    for a, b in slices(at):
        data = np.zeros(int(at[b] - at[a]) + 8, dtype=np.uint8)
        data[:-8] = LOWER[raw[at[a] : at[b]]]
        spans = chunk_spans(data, at[a : b + 1] - at[a])
        yield a, b, data.tobytes(), at[a : b + 1] - at[a], spans, hash_spans(data, spans[0], spans[1])


def ambiguous_chunks(rows: DataFrame) -> list[int]:
    """Hashes that more than one chunk has: about one in 10**7 corpora of a billion chunks has any."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, _, (starts, ends, _), hashes in _chunked(batch.column(0)):
                found = {data[s:e]: h for s, e, h in zip(starts.tolist(), ends.tolist(), hashes.view(np.int64).tolist(), strict=True)}
                yield pa.RecordBatch.from_arrays([pa.array(found.values(), pa.int64()), pa.array(found.keys(), pa.binary())], names=["chunk", "content"])

    chunks = rows.select("text").mapInArrow(contents, "chunk long, content binary").distinct()
    return [r["chunk"] for r in chunks.groupBy("chunk").count().where("count > 1").collect()]


def text_recipes(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``content``, ``recipe`` and ``text_sha256`` of every row; texts are equal when recipes are."""
    ambiguous = np.array(sorted(ambiguous_chunks(rows)), dtype=np.int64)

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, doc_bytes, (starts, ends, chunks_at), hashes in _chunked(batch.column(1)):
                unclear = np.isin(hashes.view(np.int64), ambiguous)
                recipe, digest = [], []
                for i in range(b - a):
                    own = slice(chunks_at[i], chunks_at[i + 1])
                    more = [hashlib.sha256(data[starts[k] : ends[k]]).digest() for k in np.flatnonzero(unclear[own]) + chunks_at[i]] if len(ambiguous) else []
                    recipe.append(b"".join([int(own.stop - own.start).to_bytes(8, "little"), hashes[own].tobytes(), *more]))
                    digest.append(hashlib.sha256(data[doc_bytes[i] : doc_bytes[i + 1]]).hexdigest())
                ids, keys = (batch.column(k).slice(a, b - a) for k in (0, 2))
                yield pa.RecordBatch.from_arrays(
                    [ids, keys, pa.array(recipe, pa.binary()), pa.array(digest, pa.string())], names=["doc_id", "content", "recipe", "text_sha256"]
                )

    return rows.select("doc_id", "text", "content").mapInArrow(recipes, "doc_id long, content long, recipe binary, text_sha256 string")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are equal but for the case of A to Z; of each group the row with the largest ``doc_id`` stays.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``
    and ``content``, which names the row's text (see ``rows.keep_one_each``). A null text counts as
    empty. A null ``doc_id`` is smaller than any other. Of rows alike in
    ``doc_id`` and text one is kept. An empty table gives no rows.

    Groups are counted by partial aggregates; the join back to the rows
    carries recipes of a few bytes. Both of its sides are written out first, which lets
    adaptive execution split it where one group is large.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), content_key(text).alias("content"))
    made = text_recipes(rows).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    best = F.max(F.struct("doc_id", "_row"))
    groups = made.groupBy("recipe").agg(best.alias("_best"), F.count("*").alias("group_size")).checkpoint()
    kept = F.col("_row") == F.col("_best._row")
    return made.join(groups, "recipe").select(
        "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "text_sha256", "content"
    )
