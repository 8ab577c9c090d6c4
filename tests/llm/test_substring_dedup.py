import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm.substring_dedup import WINDOW, grouped_texts, remove_repeated_passages, repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_version(corpus):
    order = lambda i: -1 if i is None else i
    seen = defaultdict(lambda: 10**9)
    split = [(order(r[0]), WORD.findall(r[1] or "")) for r in corpus]
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            w = tuple(words[k : k + WINDOW])
            seen[w] = min(seen[w], i)
    for i, words in split:
        gone = {k + j for k in range(len(words) - WINDOW + 1) if seen[tuple(words[k : k + WINDOW])] < i for j in range(WINDOW)}
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def test_equals_a_plain_version(docs, corpus):
    rows = remove_repeated_passages(docs).collect()
    got = Counter((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in rows)
    assert got == Counter(plain_version(corpus))
    assert sum(r["n_removed"] for r in rows) > 500


def test_white_space_is_kept_if_asked(docs, corpus):
    out = remove_repeated_passages(docs, one_space=False)
    assert set(out.columns) == {*docs.columns, "n_words", "n_removed"}
    rows = out.collect()
    want = Counter((r[0], r[1] or "") for r in corpus)
    assert all(want[r["doc_id"], r["text"]] for r in rows if r["n_removed"] == 0)
    got = Counter((-1 if r["doc_id"] is None else r["doc_id"], " ".join(WORD.findall(r["text"]))) for r in rows)
    assert got == Counter((i, t) for i, _, _, t in plain_version(corpus))


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


@pytest.mark.parametrize("n_docs", [60, 600])
def test_only_shared_windows_are_compared_at_any_size(spark, n_docs):
    """Made-up texts of 100 different words each; every tenth also has a shared passage of 20."""
    own = F.expr("concat_ws(' ', transform(sequence(1, 100), k -> concat(id, '-', k)))")
    shared = " ".join(f"shared{k}" for k in range(20))
    docs = spark.range(n_docs).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.concat_ws(" ", own, F.lit(shared))).otherwise(own).alias("text"))
    rows, _ = grouped_texts(docs, groups=7)
    for parts in (1, 50):
        compared = repeated_windows(rows, parts, groups=7).agg(F.sum(F.octet_length("first") / 4)).first()[0]
        assert n_docs // 10 * 8 <= compared <= n_docs // 10 * 20 + n_docs  # of 88 windows and more a text
