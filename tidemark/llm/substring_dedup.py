"""Remove passages that an earlier document already has.

A window is ``WINDOW`` consecutive words. Every word goes that lies in a window
whose words also follow each other in a document with a smaller id. Texts are
dealt out to groups once and passed over three times:

1. Count. Each window is represented by the smallest hash among its
   ``ANCHOR``-word parts, which equal windows share and neighbouring windows
   mostly do too. Every group sketches these hashes. The sketches are merged
   (count-min, two rows of counters) in parts, whose number grows with the input so
   that each counter serves equally few hashes at any size. Estimates are never too low,
   and each group gets back those of its own hashes: no task or broadcast holds the whole sketch.
2. Compare. Only windows estimated to repeat are grouped, by 128-bit hash, to
   find the smallest document that has each.
3. Cut. Removed windows meet the texts again and their words are cut out.

Windows and their positions travel as packed arrays, not as a row for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.packed import blocks, unpacked
from tidemark.llm.words import Words, mix, ragged, text_slices

WINDOW = 13
ANCHOR = 7
#: Bytes of text whose anchors one part of the sketch counts, on average, and the counters in each of its two rows.
PART_BYTES = 1 << 24
COUNTER_BITS = 23
#: Bytes of text in a group, on average.
GROUP_BYTES = 6 << 20

_MULTIPLIERS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)
NO_ID = np.iinfo(np.int64).min


def sequences(hashes: np.ndarray, n: int, which: int) -> np.ndarray:
    """A hash of each ``n`` consecutive values (documents not regarded)."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _MULTIPLIERS[which] + hashes[k : k + count]
    return mix(out)


class Windows:
    """All windows of a slice of documents: first word, document and anchor of each."""

    def __init__(self, words: Words):
        self.hashes = words.hashes()
        counts = np.maximum(words.counts - (WINDOW - 1), 0)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.first = ragged(words.doc_words[:-1], counts)
        parts = sequences(self.hashes, ANCHOR, 2)
        span = WINDOW - ANCHOR + 1
        least = parts[: max(len(parts) - span + 1, 0)].copy()
        for k in range(1, span):
            np.minimum(least, parts[k : k + len(least)], out=least)
        self.anchor = least[self.first]

    def codes(self, parts: int) -> np.ndarray:
        """Each window's anchor as a part of the sketch (upper half) and a number there (lower half)."""
        spread = self.anchor * _MULTIPLIERS[0]
        return (spread >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | spread & np.uint64(0xFFFFFFFF)


def sketched(slices: list[Windows], parts: int) -> np.ndarray:
    """Sorted codes of all anchors, each at most twice: two of a kind are enough."""
    found = [np.zeros(0, np.uint64)]
    for windows in slices:
        codes = windows.codes(parts)
        new = np.ones(len(codes), dtype=bool)  # neighbouring windows with one anchor count once
        new[1:] = (codes[1:] != codes[:-1]) | (windows.doc[1:] != windows.doc[:-1])
        found.append(codes[new])
    codes = np.sort(np.concatenate(found))
    third = np.zeros(len(codes), dtype=bool)
    third[2:] = codes[2:] == codes[:-2]
    return codes[~third]


def repeated_anchors(rows: DataFrame, parts: int) -> DataFrame:
    """For each group in ``texts`` and part of the sketch, a bit for each of the group's codes: whether it is estimated to occur twice."""

    def sketch(texts: pa.Table) -> pa.Table:
        codes = sketched([Windows(words) for _, words in _slices(texts.column("text"))], parts)
        block = blocks((codes >> np.uint64(32)).astype(np.int64), {"codes": codes.astype("<u4")}, "part")
        group = pa.array([texts.column("texts")[0].as_py()] * len(block), pa.int64())
        return pa.table({"texts": group, "part": block.column(0), "codes": block.column(1)})

    def merge(sketches: pa.Table) -> pa.Table:
        codes = unpacked(sketches, "codes", "<u4")
        again = np.ones(len(codes), dtype=bool)
        for factor in (0x9E3779B1, 0x85EBCA77):
            cells = codes * np.uint32(factor) >> np.uint32(32 - COUNTER_BITS)
            again &= np.bincount(cells, minlength=1 << COUNTER_BITS)[cells] > 1
        ends = np.cumsum(pa.compute.binary_length(sketches.column("codes")).to_numpy() // 4)
        bits = [np.packbits(own).tobytes() for own in np.split(again, ends[:-1])]
        return pa.table({"texts": sketches.column("texts"), "part": sketches.column("part"), "again": pa.array(bits, pa.binary())})

    sketches = rows.groupBy("texts").applyInArrow(sketch, "texts long, part long, codes binary")
    return sketches.groupBy("part").applyInArrow(merge, "texts long, part long, again binary")


KINDS = {"one": "<u8", "two": "<u8", "doc": "<i8", "content": "<i8", "first": "<i4"}


def repeated_windows(rows: DataFrame, parts: int, groups: int) -> DataFrame:
    """Windows estimated to repeat, packed by hash: both hashes, document, its ``content`` and the first word.

    Where a smaller document of the same group has the window, its fate is clear, and only ``content`` and first word are given.
    """

    def suspects(texts: pa.Table, estimates: pa.Table) -> pa.Table:
        slices = _slices(texts.column("text"))
        windows_of = [Windows(words) for _, words in slices]
        codes = sketched(windows_of, parts)
        bits = dict(zip(estimates.column("part").to_pylist(), estimates.column("again").to_pylist(), strict=True))
        part, sizes = np.unique(codes >> np.uint64(32), return_counts=True)
        again = [np.unpackbits(np.frombuffer(bits[p], np.uint8), count=n) for p, n in zip(part.tolist(), sizes.tolist(), strict=True)]
        codes = codes[np.concatenate([np.zeros(0, np.uint8), *again]).astype(bool)]
        ids, contents = texts.column("doc_id").fill_null(NO_ID).to_numpy(), texts.column("content").to_numpy()
        every = {k: [np.zeros(0, kind)] for k, kind in KINDS.items()}
        for (at, words), windows in zip(slices, windows_of, strict=True):
            own = windows.codes(parts)
            found = np.searchsorted(codes, own)
            found = np.flatnonzero(np.append(codes, np.uint64(0))[found] == own) if len(codes) else found[:0]
            first, doc = windows.first[found], windows.doc[found]
            every["one"].append(sequences(windows.hashes, WINDOW, 0)[first])
            every["two"].append(sequences(windows.hashes, WINDOW, 1)[first])
            every["doc"].append(ids[at + doc])
            every["content"].append(contents[at + doc])
            every["first"].append((first - words.doc_words[doc]).astype(np.int32))
        values = {k: np.concatenate(v) for k, v in every.items()}
        known = later(values)
        open_ = blocks(values["one"][~known] % np.uint64(groups), {k: v[~known] for k, v in values.items()}, "windows")
        clear = {k: values[k][known] for k in ("content", "first")}
        clear = blocks(clear["content"].view(np.uint64) % np.uint64(groups), clear, "windows")
        empty = pa.array([b""] * len(clear), pa.binary())
        return pa.Table.from_batches([open_, pa.RecordBatch.from_arrays([clear.column(0), empty, empty, empty, *clear.columns[1:]], names=["windows", *KINDS])])

    schema = ", ".join(["windows long", *(f"{k} binary" for k in KINDS)])
    return rows.groupBy("texts").cogroup(repeated_anchors(rows, parts).groupBy("texts")).applyInArrow(suspects, schema)


def removed_windows(repeated: DataFrame, groups: int) -> DataFrame:
    """Windows that a smaller document has, packed by ``texts`` group: the rows' ``content`` and each first word."""

    def compare(table: pa.Table) -> pa.Table:
        open_ = table.filter(pa.compute.greater(pa.compute.binary_length(table.column("one")), 0))
        clear = table.filter(pa.compute.equal(pa.compute.binary_length(table.column("one")), 0))
        values = {k: unpacked(open_, k, kind) for k, kind in KINDS.items()}
        gone = later(values)
        content = np.concatenate([values["content"][gone], unpacked(clear, "content", "<i8")])
        first = np.concatenate([values["first"][gone], unpacked(clear, "first", "<i4")])
        return pa.Table.from_batches([blocks(content.view(np.uint64) % np.uint64(groups), {"content": content, "first": first}, "texts")])

    return repeated.groupBy("windows").applyInArrow(compare, "texts long, content binary, first binary")


def _slices(texts: pa.ChunkedArray) -> list[tuple[int, Words]]:
    """The words of a text column, slice by slice, with the first row of each."""
    out, before = [], 0
    for chunk in texts.chunks:
        out += [(before + a, words) for a, _, words in text_slices(chunk)]
        before += len(chunk)
    return out


def later(values: dict[str, np.ndarray]) -> np.ndarray:
    """Which windows a document with a smaller id also has, among those given."""
    out = np.zeros(len(values["one"]), dtype=bool)
    if len(out):
        order = np.lexsort((values["two"], values["one"]))
        one, two, doc = (values[k][order] for k in ("one", "two", "doc"))
        begin = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])))
        out[order] = doc > np.repeat(np.minimum.reduceat(doc, begin), np.diff(begin, append=len(doc)))
    return out


def cut_words(words: Words, gone: np.ndarray, one_space: bool) -> list[bytes]:
    """Each document's text without the words in ``gone``, its other white space kept or made one space between words."""
    length = words.doc_bytes[-1]
    data = words.data[:length]
    change = np.zeros(length + 1, np.int8)
    if one_space:
        keep = np.zeros(length + 1, dtype=bool)
        starts, ends = words.starts[~gone], words.ends[~gone]
        change[starts] += 1
        change[ends] -= 1
        keep[:length] = np.cumsum(change[:length], dtype=np.int8) > 0
        size = np.concatenate([[0], np.cumsum(keep)])
        solid, at = data[keep[:length]].tobytes(), size[starts].tolist()
        to = size[ends].tolist()
        pieces = [solid[a:b] for a, b in zip(at, to, strict=True)]
        per_doc = np.concatenate([[0], np.cumsum(~gone)])[words.doc_words].tolist()
        return [b" ".join(pieces[a:b]) for a, b in zip(per_doc[:-1], per_doc[1:], strict=True)]
    until = np.append(words.starts[1:], length)
    last = words.doc_words[1:][words.counts > 0] - 1
    until[last] = words.doc_bytes[1:][words.counts > 0]
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, until[gone], -1)
    keep = np.cumsum(change[:length], dtype=np.int8) == 0
    at = np.concatenate([[0], np.cumsum(keep)])[words.doc_bytes].tolist()
    solid = data[keep].tobytes()
    return [solid[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def grouped_texts(docs: DataFrame, groups: int, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, T.StructType]:
    """``doc_id``, ``content`` (a hash of id and text), ``text`` and its group ``texts``; the other columns as one, so that no names clash, and their type."""
    others = docs.drop(text, "n_words", "n_removed")
    content = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.struct(*[F.col(f"`{c}`") for c in others.columns]).alias("others"),
        content.alias("content"),
        F.col(text).alias("text"),
        _group_of(content, groups).alias("texts"),
    )
    return rows, others.schema


def remove_repeated_passages(docs: DataFrame, one_space: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from every text the words in windows that a document with a smaller id also has.

    All columns of ``docs`` are returned, ``text`` without those words, with
    ``n_words`` and ``n_removed`` (of the input's words). With ``one_space`` the kept
    words are joined by single spaces; without, texts keep their white
    space, and a text that loses nothing is unchanged. Windows are judged on the input.
    A null text has no words and becomes empty; a null ``doc_id`` is smaller than any other; rows
    with one ``doc_id`` don't remove from each other. An empty table gives no rows.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups, parts = max(32, size // GROUP_BYTES), max(8, size // PART_BYTES)
    rows, others = grouped_texts(docs, groups, doc_id, text)
    removed = removed_windows(repeated_windows(rows, parts, groups), groups)

    def cut(texts: pa.Table, windows: pa.Table) -> pa.Table:
        contents, firsts = unpacked(windows, "content", "<i8"), unpacked(windows, "first", "<i4")
        order = np.argsort(contents, kind="stable")
        contents, firsts = contents[order], firsts[order]
        texts = texts.combine_chunks()
        own = texts.column("content").to_numpy()
        at, n = np.searchsorted(contents, own), np.searchsorted(contents, own, side="right") - np.searchsorted(contents, own)
        out, counts, gone_counts = [], [], []
        column = texts.column("text").combine_chunks()
        for a, b, words in text_slices(column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)):
            first = firsts[ragged(at[a:b], n[a:b])] + np.repeat(words.doc_words[:-1], n[a:b])
            change = np.bincount(first, minlength=len(words.starts) + 1) - np.bincount(first + WINDOW, minlength=len(words.starts) + 1)
            gone = np.cumsum(change)[: len(words.starts)] > 0
            out += cut_words(words, gone, one_space)
            counts.append(words.counts)
            gone_counts.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.doc_words]))
        texts = texts.select(["others"])
        for name, values in (("n_words", counts), ("n_removed", gone_counts)):
            texts = texts.append_column(name, pa.array(np.concatenate([np.zeros(0, np.int64), *values]), pa.int64()))
        return texts.append_column("text", pa.array(out, pa.binary()).cast(pa.string()))

    schema = T.StructType([T.StructField("others", others)]).add("n_words", "long").add("n_removed", "long").add("text", "string")
    done = rows.groupBy("texts").cogroup(removed.groupBy("texts")).applyInArrow(cut, schema)
    return done.select("others.*", "n_words", "n_removed", F.col("text").alias(text))


def _group_of(content: Column, groups: int) -> Column:
    """``content``, as an unsigned number, modulo ``groups``."""
    half = F.shiftrightunsigned(content, 1) % groups
    return (half * 2 + content.bitwiseAND(F.lit(1))) % groups
