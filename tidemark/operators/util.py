"""Small plan helpers: short local tables, checked broadcasts and dense row numbers."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a side may have to be broadcast by ``broadcast_if_small``.
DEFAULT_BROADCAST_ROWS = 200_000


def short_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A few rows as a frame that is part of the plan; ``createDataFrame`` of tuples starts Python workers to read them."""
    names, rows = T.StructType.fromDDL(schema).names, list(rows)
    columns = [pa.array([r[i] for r in rows]) for i in range(len(names))]
    return spark.createDataFrame(pa.table(columns, names=names), schema)


def rows_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether a frame has at most ``max_rows`` rows, reading at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; larger sides are left to a shuffle join."""
    return F.broadcast(df) if rows_at_most(df, max_rows) else df


def dense_ids(df: DataFrame, start: int = 1, name: str = "id") -> DataFrame:
    """Add contiguous ids ``start, start + 1, ...`` without a single-partition sort.

    The frame is checkpointed (reliably, to the checkpoint directory) so that
    both passes see identical partitions; per-partition row counts (one row
    per partition) give each partition its offset.
    """
    fixed = df.checkpoint(eager=True)
    tagged = fixed.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = df.sparkSession
    offs = spark.createDataFrame(offsets or [(0, start)], "_pid int, _offset long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offs), "_pid")
        .withColumn(name, F.col("_offset") + local)
        .drop("_pid", "_mid", "_offset")
    )
