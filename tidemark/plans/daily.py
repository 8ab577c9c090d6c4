"""The noon daily run: take what landed since the last run and load it.

1. Due files: arrivals landed at or before the run time that either landed
   after the last recorded run started or have no successful attempt yet.
2. Their raw lines are backed up by business day.
3. Each feed's due files are parsed by header and loaded as one batch
   (errors appended first, then the table, then control totals).
4. The run ends with one state row per feed: files taken, totals and a
   final status (``SUCCEEDED``, or ``FAILED`` with the error text).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import STATISTICS, VISITOR
from tidemark.functions.times import ntz_literal
from tidemark.plans.loads import backup_raw_lines, run_landed_load
from tidemark.plans.warehouse import Warehouse

RUN_STATE_SCHEMA = (
    "run_id string, run_at timestamp_ntz, feed string, files bigint, read bigint, rejected bigint, duplicates bigint, "
    "inserted bigint, updated bigint, skipped bigint, balanced boolean, status string, message string"
)


def due_files(files: DataFrame, runs: DataFrame, landed: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Arrivals still in the landing folder that this run must take."""
    last_start = runs.agg(F.max("started_at").alias("t")).first()["t"]
    succeeded = (
        runs.where(F.col("status") == "SUCCEEDED")
        .join(files.select("landing_id", "file_name"), "landing_id")
        .select("file_name")
        .distinct()
    )
    present = landed.select("file_name").distinct()
    cutoff = ntz_literal(run_at)
    arrivals = files.where(F.col("landed_at") <= cutoff).join(present, "file_name", "left_semi")
    since_last = F.col("landed_at") > ntz_literal(last_start) if last_start else F.lit(True)
    never_loaded = arrivals.join(succeeded, "file_name", "left_anti")
    return arrivals.where(since_last).unionByName(never_loaded).select("file_name", "feed", "run_date").distinct()


def scheduled_run(
    wh: Warehouse, landed: DataFrame, files: DataFrame, runs: DataFrame, run_at: dt.datetime
) -> DataFrame:
    spark = wh.spark
    run_id = wh.new_run_id()
    due = due_files(files, runs, landed, run_at).persist()
    lines = landed.join(due.select("file_name"), "file_name", "left_semi")
    backup_raw_lines(wh, lines, due)
    states = []
    for contract in (VISITOR, STATISTICS):
        count = due.where(F.col("feed") == contract.name).select("file_name").distinct().count()
        row = {"run_id": run_id, "run_at": run_at, "feed": contract.name, "files": count, "message": None}
        try:
            result = run_landed_load(wh, lines, due, contract)
            if result.applied:
                t = wh.totals().where((F.col("run_id") == result.run_id)).first().asDict()
                row.update({k: t[k] for k in ("read", "rejected", "duplicates", "inserted", "updated", "skipped", "balanced")})
            else:  # nothing that an earlier run hasn't applied
                row.update(dict.fromkeys(("read", "rejected", "duplicates", "inserted", "updated", "skipped"), 0), balanced=True)
            row["status"] = "SUCCEEDED"
        except Exception as exc:  # the run records its failure as its final state
            row.update({"status": "FAILED", "message": str(exc)})
        states.append(row)
    due.unpersist()
    out = spark.createDataFrame(
        [tuple(r.get(k) for k in [f.split()[0] for f in RUN_STATE_SCHEMA.split(", ")]) for r in states], RUN_STATE_SCHEMA
    )
    out.coalesce(1).write.mode("append").parquet(wh.path("run_states"))
    return spark.read.parquet(wh.path("run_states")).where(F.col("run_id") == run_id)


def next_noon(after: dt.datetime) -> dt.datetime:
    """The first noon strictly after a moment."""
    noon = after.replace(hour=12, minute=0, second=0, microsecond=0)
    return noon if noon > after else noon + dt.timedelta(days=1)
