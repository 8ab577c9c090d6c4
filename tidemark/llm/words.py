"""Words of Arrow text columns as numpy arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All of these are single bytes in
UTF-8, so words are found, hashed and cut on the column's byte buffer without
making a Python string for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Text bytes handled at once; working arrays take a few times as much.
SLICE_BYTES = 4 << 20

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
_SEEDS = np.array([0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive documents: byte positions in ``data``, and where each document's words begin."""

    data: np.ndarray  # uint8, padded with 8 zero bytes
    doc_bytes: np.ndarray  # n_docs + 1 byte positions
    starts: np.ndarray
    ends: np.ndarray
    doc_words: np.ndarray  # n_docs + 1 word positions

    @property
    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.doc_words)

    @property
    def docs(self) -> np.ndarray:
        """Each word's document."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, which: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; ``which`` (0 or 1) picks one of two independent functions."""
        return hash_spans(self.data, self.starts, self.ends, which)


def mix(h: np.ndarray, factor: np.uint64 = _FACTORS[0]) -> np.ndarray:
    """Spread the bits of 64-bit values, in place."""
    h ^= h >> np.uint64(32)
    h *= factor
    h ^= h >> np.uint64(29)
    return h


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """64-bit hashes of byte spans, eight bytes of every span at a time. ``data`` has 8 bytes after the last span."""
    factor = _FACTORS[which]
    eight = np.ndarray(max(len(data) - 7, 0), dtype="<u8", buffer=data, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + _SEEDS[which], factor)
    at, live = starts, None
    while len(at):
        part = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
        if live is None:
            out = mix((out ^ part) * factor, factor)
        else:
            out[live] = mix((out[live] ^ part) * factor, factor)
        more = np.flatnonzero(left > 8)
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's position in them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and len(texts) else np.empty(0, np.uint8)
    return raw, at - at[0] if len(at) else np.zeros(1, np.int64)


def words_of(raw: np.ndarray, doc_bytes: np.ndarray) -> Words:
    """Find the words of documents that lie one after another in ``raw``."""
    data = np.zeros(len(raw) + 8, dtype=np.uint8)
    data[: len(raw)] = raw
    inside = ~IS_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    begin = doc_bytes[:-1][np.diff(doc_bytes) > 0]  # words end where their document does
    first[begin] = inside[begin]
    begin = begin[begin > 0]
    last[begin - 1] = inside[begin - 1]
    starts = np.flatnonzero(first)
    return Words(data, doc_bytes, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, doc_bytes))


def slices(doc_bytes: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``most`` bytes; a longer document is a range of its own."""
    at, n = 0, len(doc_bytes) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(doc_bytes, doc_bytes[at] + most, side="right")) - 1)
        yield at, min(to, n)
        at = to


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, slice by slice, with the rows that each slice covers."""
    raw, at = text_bytes(texts)
    for a, b in slices(at, most):
        yield a, b, words_of(raw[at[a] : at[b]], at[a : b + 1] - at[a])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i], starts[i] + 1, ...`` (``lengths[i]`` of them) for every i, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
