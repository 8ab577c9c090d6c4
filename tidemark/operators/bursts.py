"""Sliding counts over the hit log, to tell machines from people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import ntz_literal, seconds_between
from tidemark.operators.hits import distinct_hits

SECOND = 1_000_000  # microseconds


def _microseconds(ts: Column) -> Column:
    return F.round(seconds_between(ntz_literal(dt.datetime(1970, 1, 1)), ts) * SECOND).cast("long")


def busiest_windows(hits: DataFrame, key: str, seconds: int = 60) -> DataFrame:
    """Per ``key``: its ``hits``, the most of them within any ``seconds``, and when the first such window starts.

    A window starts at a hit and includes a hit exactly ``seconds`` later. Hits without a key don't count.

    Hits are dealt out by key and slice of ``seconds``. A window ends in the slice it
    starts in or in the next one, so each slice also gets the hits of the one after it. Thus
    no task orders more than two slices of a key, however busy the key is.
    """
    width = seconds * SECOND
    seen = distinct_hits(hits.where(F.col(key).isNotNull()).select("hit_id", key, "hit_ts"))
    moments = seen.groupBy(key, "hit_ts").agg(F.count("*").alias("_n")).withColumn("_at", _microseconds(F.col("hit_ts")))
    own = F.floor(F.col("_at") / width)
    slices = F.array(F.struct(own.alias("slice"), F.lit(True).alias("own")), F.struct((own - 1).alias("slice"), F.lit(False).alias("own")))
    dealt = moments.withColumn("_s", F.explode(slices)).select(key, "hit_ts", "_n", "_at", F.col("_s.slice").alias("_slice"), F.col("_s.own").alias("_own"))
    window = Window.partitionBy(key, "_slice").orderBy("_at").rangeBetween(0, width)
    counted = dealt.withColumn("_within", F.sum("_n").over(window)).where("_own")
    return counted.groupBy(key).agg(
        F.sum("_n").alias("hits"),
        F.max("_within").alias("peak_hits"),
        F.max_by("hit_ts", F.struct("_within", -F.col("_at"))).alias("peak_start"),
    )
