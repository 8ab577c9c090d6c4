import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.packing import pack_documents, pack_histogram


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=20))
def test_patterns_place_every_piece(counts):
    patterns = pack_histogram(counts, 64)
    placed = Counter()
    for pattern, n in patterns:
        assert n > 0 and sum(pattern) <= 64
        for length in pattern:
            placed[length] += n
    assert placed == Counter(counts)


def test_pieces_cover_documents_and_sequences(docs, corpus, vocabulary):
    library, size = Tokenizer.from_file(vocabulary), 256
    rows = pack_documents(docs, vocabulary, size=size).collect()
    want = Counter()
    for row in corpus:
        ids = np.array([*library.encode(row[1] or "", add_special_tokens=False).ids, 1], "<u4")
        for a in range(0, len(ids), size):
            own = ids[a : a + size]
            want[row[0], a, len(own), zlib.crc32(own.tobytes()), len(ids)] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
    assert sum(r["length"] for r in rows) > 0.95 * size * len(sequences)


def test_empty_table(no_docs, vocabulary):
    assert pack_documents(no_docs, vocabulary).collect() == []
