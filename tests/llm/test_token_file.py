import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.token_file import BLOCK, compress, decompress, read_token_files, write_token_files


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 65535), max_size=300), st.integers(1, 30))
def test_round_trip(ids, times):
    ids = np.array(ids * times, np.uint16)
    assert (decompress(compress(ids)) == ids).all()


def test_blocks_and_damage():
    ids = np.random.default_rng(1).zipf(1.3, 3 * BLOCK + 5).clip(0, 65535).astype(np.uint16)
    frame = compress(ids)
    assert len(frame) < 2 * len(ids) and (decompress(frame) == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        decompress(frame[:-40] + b"\0\1\2\3" + frame[-36:])
    with pytest.raises(ValueError, match="not a frame"):
        decompress(b"JUNK" + frame[4:])


def test_repeated_words_take_less_room_than_deflated_ids():
    """Made-up prose: frequent and rare words, and pairs that often follow each other."""
    rng = np.random.default_rng(2)
    ids = rng.zipf(1.2, 200_000).clip(0, 40000)
    follows = rng.random(len(ids) - 1) < 0.3
    ids[1:][follows] = ids[:-1][follows] * 7 % 40001
    frame = compress(ids.astype(np.uint16))
    assert len(frame) < len(zlib.compress(ids.astype("<u2").tobytes(), 6)) and (decompress(frame) == ids).all()


def test_files_hold_all_documents_in_order(spark, docs, corpus, vocabulary, scratch):
    write_token_files(docs, scratch, vocabulary)
    rows = sorted(read_token_files(spark, scratch).collect(), key=lambda r: r["start"])
    library = Tokenizer.from_file(vocabulary)
    want = Counter()
    for row in corpus:
        ids = np.array([*library.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        want[row[0], len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == want
    at = 0
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert ids == sorted(ids)


def test_empty_table(spark, no_docs, vocabulary, scratch):
    write_token_files(no_docs, scratch, vocabulary)
    assert read_token_files(spark, scratch).collect() == []
