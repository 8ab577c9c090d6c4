"""Near-duplicate documents by SimHash, found with a hierarchical index in Gray order.

Two fingerprints within ``MOST_BITS`` differing bits agree on at least ``k`` of
``MOST_BITS + k`` parts of their bits. Rows are dealt out by the values of every ``k``
parts; ``k`` grows with the number of fingerprints, so that the buckets don't.
Each bucket is searched with an index of its own: fingerprints sorted
by Gray rank, so that neighbours differ in few bits; nodes over runs of them that
hold the bits all members share; and nodes over nodes. Two nodes are compared by
the differences of the bits that both hold. Going down, more shared bits add to
these, and a pair is dropped with all below it once they exceed the limit.
Pairs of nodes whose members are all linked already are dropped as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import content_key
from tidemark.llm.words import IS_SPACE, Words, text_slices
from tidemark.operators.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
FAN_OUT = 8  # members of a node
PAIRS = 1 << 21  # compared at once
BUCKET_ROWS = 4096  # at most, on average
TASK_ROWS = 1 << 23  # fingerprints that one task searches, on average

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` words joined by spaces, and where each document's begin; shorter texts are one run."""
    data = words.data[: words.doc_bytes[-1]]
    ends = np.cumsum(words.ends - words.starts + 1) - 1
    starts = ends - (words.ends - words.starts)
    spaced = np.full(len(starts) and ends[-1] + 1, 32, np.uint8)
    inside = np.ones(len(spaced), dtype=bool)
    inside[ends] = False
    spaced[inside] = LOWER[data[~IS_SPACE[data]]]
    solid = spaced.tobytes()
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(begin[-1]) + np.repeat(words.doc_words[:-1] - begin[:-1], counts)
    last = np.minimum(first + size, np.repeat(words.doc_words[1:], counts)) - 1
    runs = map(solid.__getitem__, map(slice, starts[first].tolist(), ends[last].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, count=len(first)), begin


def majority_bits(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Per document the bits that more than half of its hashes have; zero without any."""
    counts = np.diff(begin)
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    parts = -(-counts[some] // 65535)  # four 16-bit sums share a word
    of = np.repeat(np.arange(len(some)), parts)
    start = begin[some][of] + (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * 65535
    whole = np.flatnonzero(np.diff(of, prepend=-1))
    for k in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(0x0001000100010001), start)
        for lane in range(4):
            ones = np.add.reduceat((sums >> np.uint64(16 * lane) & np.uint64(0xFFFF)).astype(np.int64), whole)
            out[some] |= (2 * ones > counts[some]).astype(np.uint64) << np.uint64(16 * lane + k)
    return out


def fingerprints(rows: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``content`` and the text's ``fingerprint`` as a signed long."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(*shingle_hashes(words, size)) for _, _, words in text_slices(batch.column(2))]
            bits = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits)], names=["doc_id", "content", "fingerprint"])

    return rows.select("doc_id", "content", "text").mapInArrow(find, "doc_id long, content long, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Place of each pattern in the order in which neighbours differ in one bit."""
    for k in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(k))
    return bits


def group_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` items' group, given links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while True:
        x, y = label[a], label[b]
        new, low = label.copy(), np.minimum(x, y)
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_pairs(bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints in Gray order that join all that are within ``most`` bits, directly or over others."""
    n = len(bits)
    at = [np.arange(n - k) for k in range(1, min(n, FAN_OUT))]
    links = [(i[near], i[near] + k) for k, i in enumerate(at, 1) if len(near := np.flatnonzero(np.bitwise_count(bits[i] ^ bits[i + k]) <= most)) or True]
    a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*links, strict=True)) if links else (np.zeros(0, np.int64),) * 2
    label = group_labels(n, a, b)
    levels = [(bits, np.full(n, ~np.uint64(0)), label, label)]  # pattern, shared bits, smallest and largest label
    while len(levels[-1][0]) > FAN_OUT:
        pattern, shared, low, high = levels[-1]
        begin = np.arange(0, len(pattern), FAN_OUT)
        every, any_ = np.bitwise_and.reduceat(pattern, begin), np.bitwise_or.reduceat(pattern, begin)
        shared = np.bitwise_and.reduceat(shared, begin) & ~(every ^ any_)
        levels.append((every & shared, shared, np.minimum.reduceat(low, begin), np.maximum.reduceat(high, begin)))
    top = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
    out = [(a, b)]
    while stack:
        level, x, y = stack.pop()
        pattern, shared, low, high = levels[level]
        go = (x <= y) & (np.bitwise_count((pattern[x] ^ pattern[y]) & shared[x] & shared[y]) <= most)
        go &= (low[x] != high[x]) | (low[y] != high[y]) | (low[x] != low[y])
        x, y = x[go], y[go]
        if level == 0:
            out.append((x, y))
            continue
        size = len(levels[level - 1][0])
        for i in range(0, len(x), PAIRS // FAN_OUT**2):
            own_x, own_y = x[i : i + PAIRS // FAN_OUT**2], y[i : i + PAIRS // FAN_OUT**2]
            child = np.arange(FAN_OUT)
            xs = np.repeat((own_x[:, None] * FAN_OUT + child), FAN_OUT, axis=1).ravel()
            ys = np.tile(own_y[:, None] * FAN_OUT + child, (1, FAN_OUT)).ravel()
            inside = (xs < size) & (ys < size)
            stack.append((level - 1, xs[inside], ys[inside]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def shared_masks(most: int, agree: int) -> list[int]:
    """Bit masks, one of which at least is free of differences between any two patterns within ``most`` bits."""
    parts = most + agree
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(masks, agree)]


def masks_for(rows: int, most: int) -> list[int]:
    """The fewest masks whose buckets hold ``BUCKET_ROWS`` of ``rows`` fingerprints or less, on average."""
    for agree in range(1, 65 - most):
        masks = shared_masks(most, agree)
        if rows >> min(m.bit_count() for m in masks) <= BUCKET_ROWS:
            break
    return masks


def links_within(fingerprints: DataFrame, most: int, masks: list[int] | None = None) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that connect all pairs within ``most`` bits.

    Every group of a bucket is returned as a star around one member, so there are never more links than rows.
    """
    rows = fingerprints.count()
    masks = masks or masks_for(rows, most)
    parts = [F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("value")) for k, m in enumerate(masks)]
    dealt = fingerprints.select("fingerprint", F.explode(F.array(*parts)).alias("_p")).select("_p.part", "_p.value", "fingerprint")
    tasks = rows * len(masks) // TASK_ROWS
    more = [tasks] if tasks > int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [tuple(c.to_numpy() for c in batch.columns) for batch in batches]
        if not table:
            return
        part, value, bits = (np.concatenate(x) for x in zip(*table, strict=True))
        bits = bits.view(np.uint64)
        order = np.lexsort((gray_rank(bits), value, part))
        part, value, bits = part[order], value[order], bits[order]
        new = np.append(True, (part[1:] != part[:-1]) | (value[1:] != value[:-1]))
        bucket = np.cumsum(new)
        begin = np.append(np.flatnonzero(new), len(bucket))
        size = np.diff(begin)
        links = [(np.zeros(0, np.int64),) * 2]
        small = np.repeat(size <= 4 * FAN_OUT, size)  # a few neighbours each: all small buckets at once
        for k in range(1, min(4 * FAN_OUT, len(bits))):
            i = np.flatnonzero(small[: len(bits) - k] & (bucket[: len(bits) - k] == bucket[k:]))
            near = i[np.bitwise_count(bits[i] ^ bits[i + k]) <= most]
            links.append((near, near + k))
        for k in np.flatnonzero(size > 4 * FAN_OUT):
            a, b = near_pairs(bits[begin[k] : begin[k + 1]], most)
            links.append((a + begin[k], b + begin[k]))
        a, b = (np.concatenate(x) for x in zip(*links, strict=True))
        label = group_labels(len(bits), a, b)
        linked = np.flatnonzero(label != np.arange(len(bits)))
        signed = bits.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[label[linked]])], names=["a", "b"])

    return dealt.repartition(*more, "part", "value").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MOST_BITS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints link up through steps of at most ``most`` differing bits.

    One row per input row: ``doc_id``; ``fingerprint``, 16 hexadecimal digits;
    ``component_id``, the smallest ``doc_id`` in the group; and ``content`` (see ``rows``).
    A to Z are lower-cased; shingles are ``size`` words, a shorter text is one shingle, and a text
    without words, null included, has fingerprint zero, which links like any other. Null
    ids count only if a group has no others. An empty table gives no rows.

    Rows with one fingerprint are one node, so groups of copies cost nothing further.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), content_key(text).alias("content"))
    marked = fingerprints(rows, size).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    labels = connected_components(links_within(nodes, most)).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    # Written out, so that both sides of the join are plain and one with a large group is split.
    of = grouped.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(of, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "content"
    )
