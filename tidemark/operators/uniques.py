"""Distinct visitors over the last days, from stored daily summaries instead of old hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.util import broadcast_if_small

PERIODS = {"visitors_7d": 7, "visitors_30d": 30}  # days, the reported one included
LG_SIZE = 14  # sketches of 2 ** 14 cells: a relative error of about 0.8%, merged ones alike
SUMMARIES = "day date, visitors binary"


def add_daily_visitors(hits: DataFrame, path: str) -> None:
    """Add the addresses of ``hits`` to the summaries of their days.

    Each call appends one sketch for each day that its hits touch, so late hits reach
    their day without a rewrite, and adding hits twice changes nothing.
    """
    daily = hits.groupBy(F.to_date("hit_ts").alias("day")).agg(F.hll_sketch_agg("email", LG_SIZE).alias("visitors"))
    daily.write.mode("append").parquet(path)


def rolling_visitors(spark: SparkSession, path: str) -> DataFrame:
    """Per day with hits, about how many different addresses were seen in each period that ends with it.

    Only the summaries are read. Each day's is handed to the days whose periods hold it, where
    sketches are merged by partial aggregates.
    """
    daily = spark.read.schema(SUMMARIES).parquet(path).groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors")).checkpoint()
    ends = F.explode(F.sequence("day", F.date_add("day", max(PERIODS.values()) - 1)))
    handed = daily.select(F.col("day").alias("seen"), "visitors", ends.alias("day")).join(broadcast_if_small(daily.select("day")), "day")

    def within(days: int):
        own = F.when(F.datediff("day", "seen") < days, F.col("visitors"))
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(own)), F.lit(0))

    return handed.groupBy("day").agg(*[within(days).alias(name) for name, days in PERIODS.items()])
