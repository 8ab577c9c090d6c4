import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa

from tidemark.llm import exact_dedup
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.rows import keep_one_each


def normal(text):
    return (text or "").encode().lower()


def check(docs, corpus):
    groups = defaultdict(list)
    for row in corpus:
        groups[normal(row[1])].append(row[0])
    order = lambda i: -1 if i is None else i
    want = Counter((row[0], max(groups[normal(row[1])], key=order), len(groups[normal(row[1])]), hashlib.sha256(normal(row[1])).hexdigest()) for row in corpus)
    out = exact_duplicates(docs).checkpoint()
    rows = out.collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)
    stay = keep_one_each(docs, out)
    assert stay.columns == docs.columns
    assert Counter(normal(r["text"]) for r in stay.collect()) == Counter(groups.keys())


def test_groups_equal_a_plain_version(docs, corpus):
    check(docs, corpus)


def test_chunks_with_one_hash_are_told_apart(docs, corpus, monkeypatch):
    """With hashes of two values nearly every chunk is ambiguous, and results stay right."""
    import numpy as np

    plain = exact_dedup.hash_spans
    few = lambda data, starts, ends: plain(data, starts, ends) % np.uint64(2)
    chunked = exact_dedup._chunked
    monkeypatch.setattr(exact_dedup, "_chunked", lambda texts: ((*x[:5], few(np.frombuffer(x[2], np.uint8), *x[4][:2])) for x in chunked(texts)))
    check(docs, corpus)


def test_chunks_do_not_depend_on_the_document_before():
    """A made-up text with a cut right after its 128th byte, stored after many different neighbours."""
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    chunks = lambda texts: [
        tuple(hashes[at[i] : at[i + 1]].tolist()) for a, b, _, _, (_, _, at), hashes in exact_dedup._chunked(pa.array(texts)) for i in range(b - a)
    ]
    cut_early = lambda text: exact_dedup.LEAST_BYTES in next(exact_dedup._chunked(pa.array([text])))[4][0]
    text = next(t for t in iter(lambda: letters(300), None) if cut_early(t))
    after = chunks([t for _ in range(5000) for t in (letters(20), text)])[1::2]
    assert set(after) == set(chunks([text]))


def test_empty_table(no_docs):
    assert exact_duplicates(no_docs).collect() == []


def test_a_large_group_is_split_over_tasks(spark):
    """One made-up text holds most rows; with a low limit the join back to the rows splits it."""
    limits = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k) for k in limits}
    rows = [(i, "the same text" if i % 4 else f"text {i}") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        found = exact_duplicates(docs)
        assert max(r["group_size"] for r in found.collect()) == 15000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
