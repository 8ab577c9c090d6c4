import re
from collections import Counter

from tidemark.llm.quality import host_rates, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def features(text):
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    full = [line for line in lines if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(full) - len(set(full)), len(repeated)


def test_features_equal_a_plain_version(docs, corpus):
    want = Counter()
    for row in corpus:
        f = features(row[1])
        want[(row[0], *f, f[0] < 10 or 100 * f[4] > 20 * f[0])] += 1
    rows = judge_documents(docs).collect()
    assert Counter(tuple(r)[:7] for r in rows) == want
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_a_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, "short" if i % 10 == 0 else good, f"fine{i % 7}") for i in range(700)]
    rows += [(5000, good, None), (5001, good, "new"), (5002, "short", "newer"), (5003, good, "newer")]
    out = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not out[0]["base_failed"] and not out[0]["kept"]
    assert all(out[i]["kept"] != out[i]["base_failed"] for i in out if i >= 1000)
    assert out[5000]["host_rate"] is None and 0 < out[5001]["host_rate"] < 0.5


def test_small_hosts_are_shrunk_more(spark):
    rows = [(h, k < f) for h, n, f in (("a", 4, 4), ("b", 400, 400), ("c", 400, 20), ("d", 400, 40)) for k in range(n)]
    rates = {r["host"]: r["host_rate"] for r in host_rates(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert rates["c"] < rates["d"] < rates["a"] < rates["b"] < 1


def test_empty_table(no_docs):
    assert judge_documents(no_docs).collect() == []
