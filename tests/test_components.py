import random

from tidemark.operators.components import connected_components


def test_components_of_chains_hubs_and_loops(spark):
    rng = random.Random(3)
    chain = list(range(200))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((1000, 1001 + k) for k in range(60)), (5000, 5001), (5001, 5000), (7000, 7000)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(200), 0), **dict.fromkeys(range(1000, 1061), 1000), 5000: 5000, 5001: 5000}


def test_the_edges_of_a_hub_are_never_sorted_in_one_task(spark, monkeypatch):
    plans, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: plans.append(self._jdf.queryExecution().executedPlan().toString()) or checkpoint(self, *a))
    edges = spark.range(1, 500).selectExpr("0L AS a", "id AS b")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}
    assert any("ShuffledHashJoin" in p for p in plans)
    assert not any("SortMergeJoin" in p for p in plans)
