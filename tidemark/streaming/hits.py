"""Hit streams: each hit once, and hourly windows with a lateness rule.

Every micro-batch is written to folders of its own and counts once its row is
in ``commits``. A batch that a crash cut short is written again elsewhere, and
one already committed is skipped, so a restart neither loses nor repeats hits.
Nothing expires: a hit counts however late its file lands.

Once ``merge_after`` batches have been committed, their folders are merged into one, so many
merged ones again, and so on. However long a stream lives, a batch reads few folders, and a hit is rewritten
only a few times. Folders that were merged are no longer read and can be deleted (``HitStore.unused_runs``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.util import short_table
from tidemark.plans.warehouse import path_exists

HIT_SCHEMA = (
    "hit_id bigint, email string, hit_ts timestamp_ntz, received_ts timestamp_ntz, event_type string, "
    "page string, ip string, browser string, platform string"
)
COUNT_SCHEMA = "window_start timestamp_ntz, email string, hits bigint, late bigint"
WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, hits bigint, emails bigint, late bigint"
# ``first`` and ``level`` are set for merged batches: the first of them, and how often they have been merged.
COMMIT_SCHEMA = "batch bigint, run string, latest timestamp_ntz, first bigint, level int"

# From a window's start until it takes no more hits, by arrival time: its hour and two more.
OPEN_FOR = dt.timedelta(hours=3)
# Batches whose folders are merged into one.
MERGE_AFTER = 32


class HitStore:
    """Tables that a hit stream writes, a folder per run. One store belongs to one stream checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _all_commits(self) -> list[Row]:
        path = os.path.join(self.root, "commits")
        if not path_exists(self.spark, path):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        rows = rows.withColumns({"first": F.coalesce("first", "batch"), "level": F.coalesce("level", F.lit(0))})
        return sorted(rows.collect(), key=lambda c: (c["batch"], c["level"]))

    def commits(self) -> list[Row]:
        """Committed batches in order, merged ones as one, with the latest arrival time up to each."""
        out: list[Row] = []
        for row in reversed(self._all_commits()):
            if not out or row["batch"] < out[-1]["first"]:
                out.append(row)
        return out[::-1]

    def unused_runs(self) -> list[str]:
        """Runs whose rows have been merged into others; delete their folders once no reader is left that began before."""
        used = {c["run"] for c in self.commits()}
        return [c["run"] for c in self._all_commits() if c["run"] not in used]

    def _record(self, *commit: object) -> None:
        row = self.spark.createDataFrame([commit], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "commits"))

    def commit(self, batch: int, run: str, latest: dt.datetime) -> None:
        self._record(batch, run, latest, batch, 0)

    def merge_runs(self, merge_after: int) -> list[Row]:
        """Merge the last runs of one level if there are ``merge_after`` of them, and return the commits that then hold.

        A merge cut short leaves all as it was.
        """
        if merge_after < 2:
            raise ValueError(f"merge_after must be at least 2, not {merge_after}")
        while commits := self.commits():
            last = commits[-1]
            same = [c for c in commits if c["level"] == last["level"]]  # levels only fall from first to last
            if len(same) < merge_after:
                break
            runs, run = [c["run"] for c in same], f"{last['batch']:012d}-{uuid.uuid4().hex}"
            self.write("hits", self.read("hits", HIT_SCHEMA, runs).drop("run", "day"), "received_ts", run, folders=True)
            if path_exists(self.spark, os.path.join(self.root, "counts")):
                counts = self.read("counts", COUNT_SCHEMA, runs).groupBy("window_start", "email")
                self.write("counts", counts.agg(F.sum("hits").alias("hits"), F.sum("late").alias("late")), "window_start", run)
                self.write("windows", self._last_emitted(runs), "window_start", run)
            self._record(last["batch"], run, last["latest"], same[0]["first"], last["level"] + 1)
        return commits

    def read(self, table: str, schema: str, runs: list[str]) -> DataFrame:
        """Rows of the given runs with their ``day`` and ``run``; filters on these skip folders or files."""
        schema = f"{schema}, run string, day date"
        if not runs:
            return self.spark.createDataFrame([], schema)
        base = os.path.join(self.root, table)
        return self.spark.read.schema(schema).option("basePath", base).parquet(*[os.path.join(base, f"run={r}") for r in runs])

    def write(self, table: str, rows: DataFrame, time: str, run: str, folders: bool = False) -> None:
        """Write a run's rows in few files; with ``folders``, one folder a day (adaptive execution splits large days)."""
        rows = rows.withColumn("day", F.to_date(time))
        writer = rows.hint("rebalance", "day").write.partitionBy("day") if folders else rows.hint("rebalance").write
        writer.parquet(os.path.join(self.root, table, f"run={run}"))

    def hits(self) -> DataFrame:
        """Each hit once."""
        return self.read("hits", HIT_SCHEMA, [c["run"] for c in self.commits()]).drop("run", "day")

    def emitted_windows(self) -> DataFrame:
        """Closed windows, each as last emitted."""
        return self._last_emitted([c["run"] for c in self.commits()])

    def _last_emitted(self, runs: list[str]) -> DataFrame:
        rows = self.read("windows", WINDOW_SCHEMA, runs)
        row = F.max_by(F.struct("window_end", "hits", "emails", "late"), "run").alias("row")
        return rows.groupBy("window_start").agg(row).select("window_start", "row.*")

    def windows(self) -> DataFrame:
        """Closed windows as emitted, and those still open as they stand."""
        commits = self.commits()
        runs = [c["run"] for c in commits]
        counts = self.read("counts", COUNT_SCHEMA, runs)
        if not commits:
            return window_totals(counts)
        closed_before = commits[-1]["latest"] - OPEN_FOR
        return self._last_emitted(runs).unionByName(window_totals(_from(counts, closed_before)))


def _wall_clock(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _from(counts: DataFrame, start: dt.datetime) -> DataFrame:
    return counts.where((F.col("day") >= F.lit(start.date())) & (F.col("window_start") >= _wall_clock(start)))


def add_new_hits(store: HitStore, batch: DataFrame, days: list[dt.date], earlier: list[str], run: str) -> None:
    """Write the hits of a batch that no earlier run had.

    Copies of a hit agree in all columns, so only stored hits of the same arrival days are compared.
    """
    stored = store.read("hits", HIT_SCHEMA, earlier)
    known = stored.where(F.col("day").isin(days)).select("hit_id")
    store.write("hits", batch.dropDuplicates(["hit_id"]).join(known, "hit_id", "left_anti"), "received_ts", run, folders=True)


def window_counts(hits: DataFrame) -> DataFrame:
    """Hits per window and address; late hits are counted without their address."""
    hour = F.make_timestamp_ntz(F.year("hit_ts"), F.month("hit_ts"), F.day("hit_ts"), F.hour("hit_ts"), F.lit(0), F.lit(0))
    on_time = F.col("received_ts") <= F.col("window_start") + F.lit(OPEN_FOR)
    rows = hits.withColumn("window_start", hour).withColumn("on_time", on_time)
    return rows.groupBy("window_start", F.when(F.col("on_time"), F.col("email")).alias("email")).agg(
        F.count_if("on_time").alias("hits"), F.count_if(~F.col("on_time")).alias("late")
    )


def window_totals(counts: DataFrame) -> DataFrame:
    """One row per window: on-time hits, the distinct addresses among them, and late hits."""
    sums = [F.sum("hits").alias("hits"), F.sum("late").alias("late")]
    by_address = counts.groupBy("window_start", "email").agg(*sums)
    totals = by_address.groupBy("window_start").agg(*sums, F.count("email").alias("emails"))
    end = (F.col("window_start") + F.lit(dt.timedelta(hours=1))).alias("window_end")
    return totals.select("window_start", end, "hits", "emails", "late")


def emit_windows(store: HitStore, earlier: list[str], run: str, before: dt.datetime | None, latest: dt.datetime) -> None:
    """Emit the windows that this batch closed, and again those closed earlier that it added hits to."""
    counts = store.read("counts", COUNT_SCHEMA, [*earlier, run])
    closed = counts.where(F.col("window_start") < _wall_clock(latest - OPEN_FOR))
    if before is not None:  # else all counts are of this batch
        new_from = before - OPEN_FOR
        late = counts.where((F.col("run") == run) & (F.col("window_start") < _wall_clock(new_from))).select("window_start").distinct()
        hours = [r["window_start"] for r in late.collect()]
        days = F.col("day").isin({h.date() for h in hours}) | F.col("day").between(new_from.date(), (latest - OPEN_FOR).date())
        again = short_table(store.spark, [(h, True) for h in hours], "window_start timestamp_ntz, again boolean")
        closed = closed.where(days).join(F.broadcast(again), "window_start", "left")
        closed = closed.where(F.col("again").isNotNull() | (F.col("window_start") >= _wall_clock(new_from)))
    store.write("windows", window_totals(closed), "window_start", run)


def _run(store: HitStore, source: str, checkpoint: str, columns: list[str], windows: bool, files_per_trigger: int, merge_after: int) -> None:
    def apply(batch: DataFrame, number: int) -> None:
        commits = store.merge_runs(merge_after)
        if commits and number <= commits[-1]["batch"]:
            return
        earlier, run = [c["run"] for c in commits], f"{number:012d}-{uuid.uuid4().hex}"
        before = commits[-1]["latest"] if commits else None
        if before is None:  # nothing to compare with, so the batch is read only once
            seen = Observation()
            add_new_hits(store, batch.observe(seen, F.max("received_ts").cast("string").alias("latest")), [], earlier, run)
            if seen.get["latest"] is None:
                return
            latest = dt.datetime.fromisoformat(seen.get["latest"])
        else:
            arrivals = batch.groupBy(F.to_date("received_ts").alias("day")).agg(F.max("received_ts").alias("latest")).collect()
            if not arrivals:
                return
            latest = max(before, *[a["latest"] for a in arrivals])
            add_new_hits(store, batch, [a["day"] for a in arrivals], earlier, run)
        if windows:
            store.write("counts", window_counts(store.read("hits", HIT_SCHEMA, [run])), "window_start", run)
            emit_windows(store, earlier, run, before, latest)
        store.commit(number, run, latest)

    hits = (
        store.spark.readStream.schema(HIT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source)
        .select(columns)
    )
    query = hits.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_dedup(store: HitStore, source: str, checkpoint: str, files_per_trigger: int = 1000, merge_after: int = MERGE_AFTER) -> DataFrame:
    """Take in all hits landed since the last run; return every hit so far, once."""
    _run(store, source, checkpoint, ["*"], False, files_per_trigger, merge_after)
    return store.hits()


def run_hourly_windows(store: HitStore, source: str, checkpoint: str, files_per_trigger: int = 1000, merge_after: int = MERGE_AFTER) -> DataFrame:
    """Count all hits landed since the last run; return the windows so far.

    A hit is on time if it arrived at most two hours after its window's end. A window is
    emitted once a later arrival has been seen; hits that land after that are added to it.
    """
    _run(store, source, checkpoint, ["hit_id", "email", "hit_ts", "received_ts"], True, files_per_trigger, merge_after)
    return store.windows()
