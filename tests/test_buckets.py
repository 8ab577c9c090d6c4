"""A stored table laid out by key: same rows, and a large batch doesn't shuffle it."""

from tidemark.contracts import VISITOR
from tidemark.operators.merge import visitor_changes
from tidemark.plans.warehouse import Warehouse


def _rows(n, first=0, visits=1):
    return [(f"v{i}@example.com", "01/01/2025 10:00", "02/01/2025 10:00", visits, 1, None) for i in range(first, first + n)]


def _shuffles(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return plan.count("Exchange hashpartitioning")


def test_a_large_batch_meets_the_buckets_where_they_lie(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = VISITOR.stored_schema
    spark.createDataFrame(_rows(3000), schema).write.parquet(f"{scratch}/before")
    wh.register("visitor", f"{scratch}/before")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = spark.createDataFrame(_rows(2000, 2000, 9), schema).repartition(3)
        plain = visitor_changes(batch, wh.table("visitor", schema))
        wh.compact("visitor", schema, buckets=8)
        again = Warehouse(spark, scratch)
        placed = visitor_changes(batch, again.table("visitor", schema))
        assert sorted(map(tuple, placed.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
        assert (_shuffles(plain), _shuffles(placed)) == (2, 1)
        # A part of a later load joins in.
        out = again.path("tables", "visitor", "part")
        again.write_changes("visitor", placed.drop("change"), out)
        again.commit("visitor", "part", "part", out, "upsert")
        table = again.table("visitor", schema)
        assert table.count() == 4000 and {r["vistas_totales"] for r in table.collect()} == {1, 2, 9}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
