import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.bpe import encode_and_decode, speculative_encoder
from tidemark.llm.words import text_slices


def test_digests_equal_the_library(docs, corpus, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    want = Counter()
    for row in corpus:
        ids = library.encode(row[1] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want[row[0], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, encode_and_decode(docs, vocabulary).collect())) == want


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=40) | st.text("aeinrst' .,", max_size=60)))
def test_any_text_equals_the_library(texts):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = speculative_encoder(path), Tokenizer.from_file(path)
    got = []
    for _, _, words in text_slices(pa.array(texts, pa.string())):
        ids, at = encoder.encode_documents(words)
        got += [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_character_equals_the_library(vocabulary):
    """Unassigned ones too, and each capital letter before each combining accent."""
    texts = [f"a{chr(c)}b" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts += [chr(c) + chr(accent) for c in range(ord("A"), ord("Z") + 1) for accent in range(0x300, 0x370)]
    encoder, library = speculative_encoder(vocabulary), Tokenizer.from_file(vocabulary)
    for i in range(0, len(texts), 100_000):
        part = texts[i : i + 100_000]
        (_, _, words), = text_slices(pa.array(part))
        ids, at = encoder.encode_documents(words)
        got = [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
        assert got == [x.ids for x in library.encode_batch(part, add_special_tokens=False)]


def test_empty_table(no_docs, vocabulary):
    assert encode_and_decode(no_docs, vocabulary).collect() == []


@pytest.mark.parametrize("word", ["a" * 5000, "ab" * 3000, "&" * 4001])
def test_long_runs(word, vocabulary):
    encoder = speculative_encoder(vocabulary)
    (_, _, words), = text_slices(pa.array([word]))
    assert encoder.encode_documents(words)[0].tolist() == Tokenizer.from_file(vocabulary).encode(word, add_special_tokens=False).ids
