"""Landing manifest and load history: pending files, notices, latency, late and repeated arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import seconds_between

# The daily load runs at noon; a file landed after noon of its business day waits for the next run.
LOAD_HOUR = 12
# Longest a load attempt may run, in seconds.
LOAD_TIME_LIMIT_SECONDS = 900


def pending_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files none of whose arrivals has a successful load attempt."""
    attempts = files.select("landing_id", "file_name", "feed", "run_date", "landed_at").join(
        runs.select("landing_id", "run_id", "started_at", "status"), "landing_id", "left"
    )
    latest = F.max_by(F.col("status"), F.struct(F.col("started_at"), F.col("run_id")))
    return (
        attempts.groupBy("file_name")
        .agg(
            F.min("feed").alias("feed"),
            F.min("run_date").alias("run_date"),
            F.min("landed_at").alias("first_landed_at"),
            F.count("run_id").alias("attempts"),
            latest.alias("last_status"),
            F.max(F.col("status") == F.lit("SUCCEEDED")).alias("_done"),
        )
        .where(~F.coalesce(F.col("_done"), F.lit(False)))
        .drop("_done")
    )


def run_notifications(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Final state and duration of each finished attempt, flagging the time limit."""
    seconds = seconds_between(F.col("started_at"), F.col("finished_at"))
    return (
        runs.where(F.col("status").isNotNull())
        .join(files.select("landing_id", "file_name", "feed"), "landing_id", "left")
        .select("run_id", "file_name", "feed", "status", seconds.alias("seconds"))
        .withColumn("over_limit", F.col("seconds") > LOAD_TIME_LIMIT_SECONDS)
    )


def load_latency(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per arrival: attempts, failures, the first successful load and the time from landing to it.

    ``failed`` counts attempts that ended in any state but success (failed,
    timed out, stopped); ``unfinished`` those with no state yet (running, or
    lost in a crash).  ``loaded_at`` is the earliest finish of a successful
    attempt, with its run id and rows read; an arrival never loaded keeps
    nulls there, so files that are not fresh stay visible.  The history is
    reduced to one row per arrival before it meets the manifest.
    """
    status = F.col("status")
    success = status == F.lit("SUCCEEDED")
    first = F.min(F.when(success & F.col("finished_at").isNotNull(), F.struct("finished_at", "run_id", "rows_read")))
    per_arrival = runs.groupBy("landing_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(status.isNotNull() & ~success).alias("failed"),
        F.count_if(status.isNull()).alias("unfinished"),
        F.max(success).alias("loaded"),
        first.alias("_first"),
    )
    return (
        files.select("landing_id", "file_name", "feed", "run_date", "landed_at")
        .join(per_arrival, "landing_id", "left")
        .select(
            "landing_id",
            "file_name",
            "feed",
            "run_date",
            "landed_at",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.coalesce("failed", F.lit(0)).alias("failed"),
            F.coalesce("unfinished", F.lit(0)).alias("unfinished"),
            F.coalesce("loaded", F.lit(False)).alias("loaded"),
            F.col("_first.finished_at").alias("loaded_at"),
            F.col("_first.run_id").alias("load_run_id"),
            F.col("_first.rows_read").alias("rows_read"),
            seconds_between(F.col("landed_at"), F.col("_first.finished_at")).alias("latency_seconds"),
        )
    )


def _noon(day: Column) -> Column:
    return day.cast("timestamp_ntz") + F.expr(f"INTERVAL {LOAD_HOUR} HOURS")


def late_arrivals(files: DataFrame) -> DataFrame:
    """Arrivals after noon of their business day and the day whose run takes them."""
    landed_day = F.to_date("landed_at")
    taken_on = F.when(F.col("landed_at") <= _noon(landed_day), landed_day).otherwise(F.date_add(landed_day, 1))
    return (
        files.where(F.col("landed_at") > _noon(F.col("run_date")))
        .select("landing_id", "file_name", "run_date", "landed_at", taken_on.alias("taken_on"))
        .withColumn("days_late", F.datediff("taken_on", "run_date"))
    )


def redelivered(files: DataFrame) -> DataFrame:
    """File names that landed more than once."""
    return (
        files.groupBy("file_name")
        .agg(F.count("*").alias("arrivals"), F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
        .where(F.col("arrivals") > 1)
    )


def vanished_files(files: DataFrame, lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Files that landed but whose lines are gone from the landing folder, and whether they were loaded first.

    ``feed``, ``run_date`` and ``last_landed_at`` are those of the file's latest
    arrival. The manifest and the runs are reduced to a row per file and arrival
    before they meet, and the lines to their distinct names.
    """
    gone = files.join(lines.select("file_name").distinct(), "file_name", "left_anti")
    loaded = runs.where(F.col("status") == "SUCCEEDED").select("landing_id", F.lit(True).alias("loaded")).distinct()
    last = F.max(F.struct("landed_at", "landing_id", "feed", "run_date")).alias("last")
    latest = gone.join(loaded, "landing_id", "left").groupBy("file_name").agg(last, F.coalesce(F.bool_or("loaded"), F.lit(False)).alias("loaded"))
    return latest.select("file_name", "last.feed", "last.run_date", F.col("last.landed_at").alias("last_landed_at"), "loaded")
