from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm.sharding import assign_shards, fill_ring, ring_nodes


def _check(rows, shards, total):
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    counts = [len(by_shard.get(s, [])) for s in range(shards)]
    assert sum(counts) == total and max(counts) - min(counts) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


@pytest.mark.parametrize("n", [0, 1, 2, 7, 40, 5003])
def test_shards_are_balanced_and_slots_gapless(spark, n):
    rows = spark.range(0, n, numPartitions=6).select(F.col("id").alias("doc_id"))
    _check(assign_shards(rows, 40).collect(), 40, n)


def test_hot_ids_and_clashing_columns(spark, docs, corpus):
    out = assign_shards(docs.withColumnRenamed("_row", "_pid").withColumn("place", F.lit(1)).withColumn("shard", F.lit("x")), 7)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "_pid", "content", "kept", "place", "shard", "slot"]
    rows = out.collect()
    _check(rows, 7, len(corpus))
    assert Counter((r["doc_id"], r["text"], r["_pid"], r["kept"]) for r in rows) == Counter((r[0], r[1], r[5], r[7]) for r in corpus)
    hot = spark.range(3000).select(F.when(F.col("id") > 1000, F.col("id")).alias("doc_id"), "id")
    _check(assign_shards(hot, 9).collect(), 9, 3000)


@pytest.mark.parametrize("slack,most", [(0.0, 0.25), (0.1, 0.12)])
def test_one_more_shard_moves_few_rows(spark, slack, most):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"))
    before, after = ({r["doc_id"]: r["shard"] for r in assign_shards(rows, k, slack).collect()} for k in (40, 41))
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 1 / 45 < moved < most
    assert max(Counter(after.values()).values()) <= 20000 / 41 * (1 + slack) + 1


def test_overflow_continues_clockwise():
    nodes = [(10, 0), (20, 1), (30, 2), (40, 0)]
    stretches = fill_ring({5: 6, 15: 1, 35: 2}, nodes, 3)
    assert stretches == [(5, 0, 3, 0, 0), (15, 6, 7, 1, 0), (5, 3, 5, 1, 1), (5, 5, 6, 2, 0), (35, 7, 9, 2, 1)]


def test_nodes_stay_when_shards_join(spark):
    assert set(ring_nodes(spark, 3)) < set(ring_nodes(spark, 4))
