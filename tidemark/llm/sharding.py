"""Deal rows to shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring. A row belongs to the first node at or
after its own place, which the hash of its id decides. No shard takes more than its
capacity: what overflows continues clockwise to the next node of a shard with room. So
shards are balanced by construction, and another shard takes most of its rows
from all others evenly while the rest mostly stays.

The ring has ``CELLS`` cells. Rows are counted per cell, and only these counts - at
most ``CELLS`` numbers, however many rows there are - are needed to decide which stretch of which cell goes
to which shard. Rows then find their shard and slot in it by their place in ring order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.util import dense_ids

CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 256  # of each shard


def ring_cell(*values: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - CELL_BITS)


def ring_nodes(spark: SparkSession, shards: int, virtual: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Cell and shard of every virtual node, clockwise. A shard's nodes stay where they are when others join."""
    nodes = spark.range(shards * virtual).select((F.col("id") % shards).alias("shard"), F.floor(F.col("id") / shards).alias("number"))
    return sorted((r["cell"], r["shard"]) for r in nodes.select(ring_cell(F.lit("node"), "shard", "number").alias("cell"), "shard").collect())


def capacities(home: Counter, rows: int, shards: int, slack: float) -> list[int]:
    """What each shard may hold, at most one apart; the larger share goes to the shards that want most."""
    least, more = divmod(int(rows * (1 + slack)) if slack else rows, shards)
    larger = sorted(range(shards), key=lambda s: (-home[s], s))[:more]
    return [least + (s in larger) for s in range(shards)]


def fill_ring(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Stretches ``cell, begin, end, shard, first_slot`` that cover all rows; ``begin`` and ``end`` count rows in ring order.

    Shards first take their own rows in ring order, then the overflow, likewise.
    """
    cells = [cell for cell, _ in nodes]
    home = {cell: bisect_left(cells, cell) % len(nodes) for cell in counts}
    wanted: Counter = Counter()
    for cell, n in counts.items():
        wanted[nodes[home[cell]][1]] += n
    room = capacities(wanted, sum(counts.values()), shards, slack)
    used, stretches, overflow, at = [0] * shards, [], [], 0

    def take(cell: int, begin: int, end: int, shard: int) -> int:
        n = min(end - begin, room[shard] - used[shard])
        if n:
            stretches.append((cell, begin, begin + n, shard, used[shard]))
            used[shard] += n
        return begin + n

    for cell in sorted(counts):
        end = at + counts[cell]
        begin = take(cell, at, end, nodes[home[cell]][1])
        if begin < end:
            overflow.append((cell, begin, end))
        at = end
    onward = list(range(len(nodes)))  # from a node of a full shard to a later one

    def open_node(i: int) -> int:
        passed = []
        while used[nodes[i][1]] >= room[nodes[i][1]]:
            passed.append(i)
            i = onward[i] if onward[i] != i else (i + 1) % len(nodes)
        for p in passed:
            onward[p] = i
        return i

    for cell, begin, end in overflow:
        while begin < end:
            begin = take(cell, begin, end, nodes[open_node(home[cell])][1])
    return stretches


def assign_shards(rows: DataFrame, shards: int, slack: float = 0.0, doc_id: str = "doc_id") -> DataFrame:
    """All columns of ``rows`` with the ``shard`` of each and its ``slot`` there, gapless from 0.

    Without ``slack`` the shards' counts are at most one apart; with it, each shard may hold that share
    more than the average, and fewer rows move when the number of shards changes. Rows of one id
    (null included) share a place on the ring but can be parted like any others. Columns of ``rows``
    that are themselves named ``shard`` or ``slot`` are replaced. An empty table gives no rows.

    Rows are sorted by ring place in ranges that split even a single id, so no task gets a
    hot one whole. All of ``rows`` is moved once: pass only the columns that are needed.
    """
    spark = rows.sparkSession
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), ring_cell(doc_id).alias("cell"), F.monotonically_increasing_id().alias("order")).checkpoint()
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    stretches = fill_ring(counts, ring_nodes(spark, shards), shards, slack)
    where = F.broadcast(spark.createDataFrame(stretches, "cell long, begin long, end long, shard int, first_slot long"))
    ranked = dense_ids(placed.orderBy("cell", f"row.`{doc_id}`", "order"), start=0, name="place")
    found = ranked.join(where, "cell").where("place >= begin and place < end")
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    return found.select(*kept, "shard", (F.col("first_slot") + F.col("place") - F.col("begin")).alias("slot"))
