import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tidemark.llm.simhash import BUCKET_ROWS, gray_rank, group_labels, links_within, masks_for, near_duplicates, near_pairs, shared_masks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits):
    label = {x: x for x in bits}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for x in label:
        for y in label:
            if x < y and (x ^ y).bit_count() <= 3:
                label[root(x)] = root(y)
    return {x: root(x) for x in label}


def test_documents_equal_a_plain_version(docs, corpus):
    bits = [fingerprint(r[1]) for r in corpus]
    root = plain_groups(set(bits))
    least = {}
    for r, b in zip(corpus, bits, strict=True):
        if r[0] is not None:
            least[root[b]] = min(least.get(root[b], r[0]), r[0])
    want = Counter((r[0], f"{b:016x}", least.get(root[b])) for r, b in zip(corpus, bits, strict=True))
    assert Counter(tuple(r)[:3] for r in near_duplicates(docs).collect()) == want


@pytest.mark.parametrize("agree", [1, 2, 3])
def test_links_join_all_near_fingerprints(spark, agree):
    """Made-up fingerprints: scattered ones, chains of small steps and a dense cloud that fills one bucket."""
    rng = np.random.default_rng(5)
    bits = set(rng.integers(0, 1 << 63, 500).tolist())
    for start in list(bits)[:40]:
        for _ in range(12):
            for _ in range(rng.integers(1, 6)):
                start ^= 1 << int(rng.integers(0, 63))
            bits.add(start)
    for _ in range(700):
        bits.add(0x1234 << 40 | int(rng.integers(0, 1 << 14)) << 3)
    nodes = spark.createDataFrame([(b,) for b in bits], "fingerprint long")
    links = links_within(nodes, 3, shared_masks(3, agree)).collect()
    order = sorted(bits)
    place = {b: i for i, b in enumerate(order)}
    a, b = (np.array([place[r[k]] for r in links]) for k in (0, 1))
    label = group_labels(len(order), a, b)
    root = plain_groups(bits)
    assert len(set(zip(label.tolist(), (root[x] for x in order), strict=True))) == len(set(label.tolist())) == len(set(root.values()))


def test_buckets_stay_small_as_the_corpus_grows():
    assert [len(masks_for(n, 3)) for n in (0, 10**6, 10**9, 10**11, 10**12)] == [4, 4, 10, 10, 20]
    for rows in (10**9, 10**12):
        assert all(rows >> m.bit_count() <= BUCKET_ROWS for m in masks_for(rows, 3))


def test_index_finds_every_pair():
    rng = np.random.default_rng(6)
    bits = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64) * np.uint64(0x1001001))
    bits = bits[np.argsort(gray_rank(bits))]
    label = group_labels(len(bits), *near_pairs(bits, 3))
    root = plain_groups(set(bits.tolist()))
    assert len(set(label.tolist())) == len(set(root.values()))


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).collect() == []
