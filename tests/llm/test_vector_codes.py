import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm.vector_codes import codebook_digest, compress_vectors, hilbert_order

SCHEMA = "vec_id long, embedding array<float>, label int, code string, _label int"


def _reference(rows, parts=8, entries=16, rounds=6):
    """The same codes, one distance after another."""
    good = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(good[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v, _ in good]
    first = sorted(range(len(good)), key=lambda k: good[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            own = defaultdict(list)
            for v in cut:
                own[near(v[p], books[p])[1]].append(v[p])
            books[p] = [[sum(x) // len(x) for x in zip(*own[k])] if k in own else e for k, e in enumerate(books[p])]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in cut]
    error = [sum(d for d, _ in f) for f in found]
    by_label = defaultdict(int)
    for (_, _, label), e in zip(good, error):
        by_label[label] += e
    text = ",".join(str(x) for book in books for e in book for x in e)
    out = [(i, "".join(f"{k:02x}" for _, k in f), e, by_label[label]) for (i, _, label), f, e in zip(good, found, error)]
    return sorted(out), hashlib.sha256(text.encode()).hexdigest()


def _run(spark, rows, partitions=3, **sizes):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(partitions)
    codes, books = compress_vectors(table, **sizes)
    return sorted(map(tuple, codes.select("vec_id", "code", "error", "label_error").collect())), codebook_digest(books)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_codes_equal_the_reference(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + spread * rng.normal(size=16)).astype("f4").tolist(), None if i % 7 == 0 else i % 3) for i in range(400)]
    rows += [(1000 + i, rows[5][1], 1) for i in range(70)] + [(-5, [0.0] * 16, 2), (2000, None, 1), (2001, [1.0] * 15 + [None], 1)]
    rows += [(2002, [float("nan")] * 16, 1), (2003, [float("inf")] * 16, None)]
    assert _run(spark, rows) == _reference(rows)


@pytest.mark.parametrize("n", [1, 2, 7])
def test_few_vectors_over_many_partitions(spark, n):
    rows = [(i, [float(i), -0.5] * 4, None) for i in range(n)]
    assert _run(spark, rows, 12) == _reference(rows)


def test_no_vectors(spark):
    assert _run(spark, [(1, None, 3)])[0] == []


def test_lengths_that_do_not_fit(spark):
    with pytest.raises(Exception, match="equal parts"):
        _run(spark, [(1, [1.0] * 9, 3)])


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(np.arange(16), np.arange(16), np.arange(16)), axis=-1).reshape(1, -1, 3)
    order = hilbert_order(grid)
    assert (np.abs(np.diff(grid[0, order[0]], axis=0)).sum(axis=1) == 1).all()
