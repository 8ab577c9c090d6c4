"""Encode and decode text with a word-end byte-pair vocabulary, by speculation.

A new word is first cut greedily into its longest vocabulary tokens. A cut is
right exactly when every two neighbouring tokens are ones that merging would
leave side by side, so all pairs are tested together in numpy; only words with
a failing pair are merged step by step. Words seen before come from a cache.

The vocabulary is a ``tokenizers`` JSON file of the kind that normalises to
lower case, drops white space and marks the last token of a word with
``</w>``. Ids and decoded text equal that library's for every text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.words import Words, ragged, text_slices

#: Splits normalised text; the leading alternative keeps the breaks between words.
PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: A byte that UTF-8 never holds ends each piece, as ``</w>`` does in the vocabulary.
END = "\xff"
NEVER = np.int64(1) << 40

LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
IS_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, inverted."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeRules:
    """The vocabulary with its merge rules as arrays over token ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        # The library's own normaliser and splitter, for words beyond ASCII: what they do depends on its version of Unicode.
        self.library = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        if len(self.tokens) > 1 << 16:
            raise ValueError(f"{path} has ids above 65,535")
        for text, i in {**vocab, **self.special}.items():
            self.tokens[i] = text
        bytes_of = byte_characters()
        self.ids: dict[str, int] = {}
        for text, i in vocab.items():
            ends = text.endswith("</w>") and len(text) > 4
            raw = "".join(chr(bytes_of[c]) for c in (text[:-4] if ends else text))
            self.ids[raw + END * ends] = i
        n = len(self.tokens)
        self.rank, self.left, self.right = np.full(n, -1, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        left, right, self.made = (np.array([vocab[t] for t in side], np.int64) for side in zip(*((a, b, a + b) for a, b in merges), strict=True))
        self.rank[self.made], self.left[self.made], self.right[self.made] = np.arange(len(merges)), left, right
        self._index(left << 20 | right, np.arange(len(merges)))
        self.single = np.zeros((2, 256), np.int64)  # ids of each byte inside a word and at its end
        for b in range(256):
            self.single[:, b] = self.ids[chr(b)], self.ids[chr(b) + END]
        self.ends = np.zeros(n, dtype=bool)
        self.length = np.zeros(n, np.int64)
        self.finder = ahocorasick.Automaton()
        for raw, i in self.ids.items():
            self.ends[i], self.length[i] = raw.endswith(END), len(raw)
            self.finder.add_word(raw, i)
        self.finder.add_word(END, -1)  # left over when the longest token took a word's last letter without its end
        self.finder.make_automaton()

    def _index(self, keys: np.ndarray, ranks: np.ndarray, bits: int = 20) -> None:
        """Hash tables from pair to rank; pairs whose slot is taken go to the next table."""
        self.tables = []
        while len(keys):
            shift = np.uint64(64 - bits)
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables) * 0x51_7CC1)
            slot = (keys.astype(np.uint64) * factor) >> shift
            at, rank = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NEVER, np.int64)
            _, first = np.unique(slot, return_index=True)
            at[slot[first]], rank[slot[first]] = keys[first], ranks[first]
            self.tables.append((factor, shift, at, rank))
            rest = np.setdiff1d(np.arange(len(keys)), first)
            keys, ranks = keys[rest], ranks[rest]

    def pair_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Rank of the rule that merges each pair; ``NEVER`` where none does."""
        key, out = x << 20 | y, np.full(len(x), NEVER)
        for factor, shift, at, rank in self.tables:
            slot = (key.astype(np.uint64) * factor) >> shift
            out = np.where(at[slot] == key, rank[slot], out)
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves tokens ``a`` and ``b`` apart when they meet in a word.

        Undo both tokens' merges, latest first. At each moment the two pieces
        that touch must have no rule that would have joined them before the
        next merge on either side happened. Of equal rules the left one acts first.
        """
        good, live = np.ones(len(a), dtype=bool), np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        next_x = next_y = np.full(len(a), NEVER - 1)
        while len(live):
            joins = self.pair_rank(x, y)
            bad = (joins < next_x) & (joins <= next_y)
            good[live[bad]] = False
            rx, ry = self.rank[x], self.rank[y]
            go = ~bad & ((rx >= 0) | (ry >= 0))
            live, x, y, rx, ry, next_x, next_y = (v[go] for v in (live, x, y, rx, ry, next_x, next_y))
            undo_x = rx > ry
            next_x, next_y = np.where(undo_x, rx, next_x), np.where(undo_x, next_y, ry)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return good

    def merge(self, symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many pieces at once: each time every piece's rule of lowest rank, wherever it applies.

        ``symbols`` holds the pieces' single-byte tokens and ``last`` marks each piece's end. Returns the tokens
        and the piece of each, in order of pieces.
        """
        piece = np.cumsum(last) - last
        ranks = np.full(len(symbols), NEVER)
        inner = np.flatnonzero(~last)
        ranks[inner] = self.pair_rank(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            begin = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, begin), np.diff(begin, append=len(piece)))
            over = lowest == NEVER
            if over.any():
                done.append((symbols[over], piece[over]))
                symbols, piece, ranks, lowest = (x[~over] for x in (symbols, piece, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            run = np.diff(at, prepend=-2) != 1  # in a run like "aaaa" every second pair merges
            at = at[(at - np.maximum.accumulate(np.where(run, at, 0))) % 2 == 0]
            symbols[at] = self.made[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, piece, ranks = symbols[keep], piece[keep], ranks[keep]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            ranks[near] = NEVER
            near = near[near + 1 < len(piece)]
            near = near[piece[near] == piece[near + 1]]
            ranks[near] = self.pair_rank(symbols[near], symbols[near + 1])
        if not done:
            return symbols, piece
        symbols, piece = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(piece, kind="stable")
        return symbols[order], piece[order]


def finer(words: Words) -> Words:
    """Lower-case the letters A to Z and part words before punctuation that follows one of them.

    The vocabulary's splitting always parts them there, so fewer different
    words remain. A letter before a character beyond ASCII keeps its case, as the two may become
    one character first. Text that may hold special tokens is left as it is.
    """
    if b"<|" in words.data.tobytes():
        return words
    data = np.where(np.append(words.data[1:], 0) < 128, LOWER[words.data], words.data)
    cut = np.flatnonzero(IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]) + 1
    first, last = np.zeros((2, len(data) + 1), dtype=bool)
    first[words.starts] = first[cut] = True
    last[words.ends] = last[cut] = True
    starts = np.flatnonzero(first)
    return Words(data, words.doc_bytes, starts, np.flatnonzero(last), np.searchsorted(starts, words.doc_bytes))


class WordEncoder:
    """Token ids of words. Subclasses say how new words are encoded; a fixed-size cache serves the rest.

    The cache is keyed by a 64-bit hash of the word, which tells apart the few
    million words that one process remembers.
    """

    SLOT_BITS = 21
    POOL_IDS = 12_000_000
    NEW_WORDS = 20_000  # encoded at once, which bounds memory

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        n = 1 << self.SLOT_BITS
        self.keys, self.at, self.size = np.zeros(n, np.uint64), np.zeros(n, np.int32), np.zeros(n, np.int32)
        self.pool, self.used = np.zeros(1 << 20, np.uint16), 0

    def encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and the number of each."""
        raise NotImplementedError

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and the number of each word's."""
        keys = words.hashes()
        slot = keys >> np.uint64(64 - self.SLOT_BITS)
        known = self.keys[slot] == keys
        at, size = self.at[slot].astype(np.int64), self.size[slot].astype(np.int64)
        missing = np.flatnonzero(~known)
        if len(missing):
            new, first, same = np.unique(keys[missing], return_index=True, return_inverse=True)
            raw = words.data.tobytes()
            spans = list(zip(words.starts[missing[first]].tolist(), words.ends[missing[first]].tolist(), strict=True))
            parts = [self.encode_new([raw[a:b] for a, b in spans[i : i + self.NEW_WORDS]]) for i in range(0, len(spans), self.NEW_WORDS)]
            ids, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
            if self.used + len(ids) > self.POOL_IDS and self.used:
                self._clear()
                return self.encode(words)
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool, np.zeros(max(len(ids), len(self.pool)), np.uint16)])
            self.pool[self.used : self.used + len(ids)] = ids
            begin = self.used + np.cumsum(sizes) - sizes
            self.used += len(ids)
            at[missing], size[missing] = begin[same], sizes[same]
            slot = new >> np.uint64(64 - self.SLOT_BITS)
            self.keys[slot], self.at[slot], self.size[slot] = new, begin, sizes
        return self.pool[ragged(at, size)], size

    def encode_documents(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents one after another, and where each document's begin (one more than documents)."""
        words = finer(words)
        ids, size = self.encode(words)
        return ids, np.concatenate([[0], np.cumsum(size)])[words.doc_words]


class SpeculativeEncoder(WordEncoder):
    """Greedy tokens for new words, verified pair by pair; see the module's description."""

    def __init__(self, path: str):
        super().__init__()
        self.rules = MergeRules(path)
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.rules.special)) + ")") if self.rules.special else None

    def encode_new(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b"\n".join(words).decode()
        if not self.split_special or not self.split_special.search(text):
            return self._encode_plain(text)
        parts = [self.split_special.split(w) for w in text.split("\n")]  # odd places hold special tokens
        ids, sizes = self._encode_plain("\n".join(x for p in parts for x in p[::2]))
        pieces, k, counts = np.split(ids, np.cumsum(sizes)[:-1]), 0, []
        out = []
        for p in parts:
            own = []
            for i, x in enumerate(p):
                own.append(np.array([self.rules.special[x]]) if i % 2 else pieces[k])
                k += 1 - i % 2
            out += own
            counts.append(sum(map(len, own)))
        return np.concatenate(out), np.array(counts)

    def _split(self, word: str) -> list[str]:
        if word.isascii():
            return PIECES.findall(word.lower())
        library = self.rules.library
        word = library.normalizer.normalize_str(word)
        return [word[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(word)]

    def _encode_plain(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_new``, for words joined by line feeds."""
        rules = self.rules
        pieces = PIECES.findall(text.lower() + "\n") if text.isascii() else [p for word in text.split("\n") for p in (*self._split(word), "\n")]
        text = "\udcff".join([*pieces, ""]).encode("utf-8", "surrogateescape").decode("latin-1")
        found = np.fromiter(chain.from_iterable(rules.finder.iter_long(text)), dtype=np.int64).reshape(-1, 2)
        end, ids = found[:, 0], found[:, 1]
        whole = (ids >= 0) & (np.diff(end, prepend=-1) == rules.length[ids])
        last = (ids < 0) | rules.ends[ids]
        piece = np.cumsum(last) - last
        inner = np.flatnonzero(~last[:-1])
        inner = inner[whole[inner] & whole[inner + 1]]
        whole[inner] &= rules.compatible(ids[inner], ids[inner + 1])
        failed = np.unique(piece[~whole])
        sizes = np.bincount(piece, minlength=len(pieces))
        if len(failed):
            raw = [pieces[k].encode() for k in failed.tolist()]
            last = np.zeros(sum(map(len, raw)), dtype=np.int64)
            last[np.cumsum([len(r) for r in raw]) - 1] = 1
            merged, of = rules.merge(rules.single[last, np.frombuffer(b"".join(raw), np.uint8)], last > 0)
            keep = np.ones(len(pieces), dtype=bool)
            keep[failed] = False
            keep = keep[piece]
            order = np.argsort(np.concatenate([piece[keep], failed[of]]), kind="stable")
            ids = np.concatenate([ids[keep], merged])[order]
            sizes[failed] = np.bincount(of, minlength=len(failed))
        breaks = np.array([p == "\n" for p in pieces], dtype=bool)
        ids = ids[~np.repeat(breaks, sizes)]
        sizes[breaks] = 0
        total = np.cumsum(sizes)[breaks]
        return ids, np.diff(total, prepend=0)


@functools.lru_cache(maxsize=1)
def speculative_encoder(path: str) -> SpeculativeEncoder:
    """One encoder for each Python process, so its cache lasts from task to task."""
    return SpeculativeEncoder(path)


def decode(ids: np.ndarray, tokens: list[str]) -> str:
    """Text of token ids as the vocabulary's file says: tokens as they are, one space between."""
    return " ".join(map(tokens.__getitem__, ids.tolist()))


def encode_and_decode(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    One row for each input row, repeated ones too: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of little-endian unsigned 32-bit ids) and
    ``decoded_sha256`` (of the decoded text in UTF-8). A null text counts as
    empty and has no ids; a null ``doc_id`` is passed through. Other columns
    are not read. The work runs where the rows lie; nothing is shuffled.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = speculative_encoder(vocabulary)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for _, _, words in text_slices(batch.column(1)):
                ids, at = encoder.encode_documents(words)
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    own = ids[a:b]
                    counts.append(b - a)
                    of_ids.append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
                    of_text.append(hashlib.sha256(decode(own, encoder.rules.tokens).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(digests, SCHEMA)
