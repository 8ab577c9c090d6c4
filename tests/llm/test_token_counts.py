import os
from collections import Counter

import numpy as np
import pytest

from tidemark.llm.token_counts import attribute, byte_encoder, section_token_counts


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_lines_equal_a_plain_version(docs, corpus, ranks):
    encoding, _ = byte_encoder(ranks)
    want = Counter()
    for row in corpus:
        lines = [x.encode() for x in (row[1] or "").split("\n")]
        lines = [x + b"\n" for x in lines[:-1]] + lines[-1:]
        owner = [k for k, x in enumerate(lines) for _ in x]
        counts, at, crossing = [0] * len(lines), 0, 0
        ids = encoding.encode_ordinary(row[1] or "")
        for token in encoding.decode_tokens_bytes(ids):
            counts[owner[at]] += 1
            crossing += owner[at] != owner[at + len(token) - 1]
            at += len(token)
        want[row[0], len(ids), tuple(map(len, lines)), tuple(counts), crossing] += 1
    rows = section_token_counts(docs, ranks).collect()
    assert Counter((r[0], r[1], tuple(r[2]), tuple(r[3]), r[4]) for r in rows) == want


def test_a_crossing_token_counts_where_it_begins():
    counts, crossing = attribute(np.array([2, 5, 7]), np.array([0, 3, 3, 7]))
    assert counts.tolist() == [2, 0, 1] and crossing == 1


def test_empty_table(no_docs, ranks):
    assert section_token_counts(no_docs, ranks).collect() == []
