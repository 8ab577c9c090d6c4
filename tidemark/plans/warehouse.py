"""A folder of Parquet tables with a ledger of committed loads.

Parquet has no ``MERGE`` and a path cannot be overwritten while it is read,
so every load writes new folders and then commits them by appending one row
to the ledger.  A table is what the ledger says it is: readers ignore
folders of runs that never committed, and a batch id found in the ledger is
not applied again, which makes reruns and stream replays safe.

Layout under the root::

    ledger/                    one row per committed batch
    files/                     the feed files of each run; they count once the run is in the ledger
    tables/<feed>/<run id>/    snapshots; changed visitor rows; statistics insert parts
    errors/                    appended error documents (id, malformacion, error_id, run_id)
    totals/                    control totals per run
    staging/<run id>/          the validated batch, written once per run
    backup/                    raw landed lines partitioned by run date
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import ERROR_LOG_SCHEMA
from tidemark.operators.util import DEFAULT_BROADCAST_ROWS, broadcast_if_small, rows_at_most, short_table

LEDGER_SCHEMA = (
    "feed string, batch_id string, run_id string, path string, mode string, committed_at timestamp_ntz"
)


FILES_SCHEMA = "feed string, source_file string, run_id string"
APPENDED_SCHEMA = "id bigint, malformacion string, error_id string, run_id string"
BUCKETS = "buckets-"  # begins the folder name of a snapshot laid out by key; the number of buckets follows
#: Orders the versions of a row that several runs changed.
VERSION = "_version"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._ledger: list | None = None

    # -- paths -------------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @staticmethod
    def new_run_id() -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def _stored(self, name: str, schema: str) -> DataFrame:
        """A table of the warehouse; only a missing folder is an empty table, any other failure is an error."""
        if not path_exists(self.spark, self.path(name)):
            return short_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    # -- ledger --------------------------------------------------------------------------
    def _all_ledger_rows(self) -> list:
        """Ledger rows (one per committed batch: small), read once and kept in step with commits."""
        if self._ledger is None:
            self._ledger = self._stored("ledger", LEDGER_SCHEMA).collect()
        return self._ledger

    def _ledger_rows(self, feed: str) -> list:
        rows = [r for r in self._all_ledger_rows() if r["feed"] == feed]
        return sorted(rows, key=lambda r: (r["committed_at"], r["run_id"]))

    def _commit_rows(self, rows: list[tuple]) -> None:
        df = short_table(self.spark, rows, LEDGER_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path("ledger"))
        names = [f.split()[0] for f in LEDGER_SCHEMA.split(", ")]
        self._all_ledger_rows().extend(Row(**dict(zip(names, r))) for r in rows)

    def commit(self, feed: str, batch_id: str, run_id: str, path: str, mode: str) -> None:
        """Record one applied batch; ``mode`` is ``snapshot`` (replaces), ``append`` or ``upsert`` (adds a part)."""
        self.commit_together(feed, [batch_id], run_id, path, mode)

    def commit_together(self, feed: str, batch_ids: Iterable[str], run_id: str, path: str, mode: str) -> None:
        """Record several batches that one run applied; all count or none."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._commit_rows([(feed, b, run_id, path, mode, now) for b in batch_ids])

    def register(self, feed: str, path: str) -> None:
        """Start a feed's table from an existing Parquet table (read in place, never rewritten)."""
        self.register_many({feed: path})

    def register_many(self, tables: dict[str, str]) -> None:
        """Register several starting tables with one ledger write."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (feed, f"initial:{path}", "initial", path, "snapshot", now)
            for feed, path in tables.items()
            if not self._ledger_rows(feed)
        ]
        if rows:
            self._commit_rows(rows)

    def applied(self, feed: str, batch_id: str) -> bool:
        return any(r["batch_id"] == batch_id for r in self._ledger_rows(feed))

    # -- files ---------------------------------------------------------------------------
    def record_files(self, feed: str, rows: DataFrame, run_id: str) -> None:
        """Note the source files of a run; done before its commit, which makes them count."""
        names = rows.select(F.lit(feed).alias("feed"), "source_file", F.lit(run_id).alias("run_id")).distinct()
        names.write.mode("append").parquet(self.path("files"))

    def new_rows(self, feed: str, rows: DataFrame) -> DataFrame:
        """Feed rows of files that no committed run has applied, whichever job ran it."""
        if not path_exists(self.spark, self.path("files")):
            return rows
        runs = self._stored("ledger", LEDGER_SCHEMA).where(F.col("feed") == feed).select("run_id")
        files = self._stored("files", FILES_SCHEMA).where(F.col("feed") == feed).join(runs, "run_id", "left_semi")
        applied = files.select(F.col("source_file").alias("_applied")).distinct()
        return rows.join(broadcast_if_small(applied), F.col("source_file").eqNullSafe(F.col("_applied")), "left_anti")

    def applied_batches(self, feed: str) -> set[str]:
        return {r["batch_id"] for r in self._ledger_rows(feed)}

    def table_paths(self, feed: str) -> list[str]:
        """The committed folders that make up a table: its last snapshot and later parts."""
        paths: list[str] = []
        for r in self._ledger_rows(feed):
            if r["mode"] == "snapshot":
                paths = [r["path"]]
            elif r["path"] not in paths:
                paths.append(r["path"])
        return paths

    def table(self, feed: str, schema, key: str = "email") -> DataFrame:
        """The table's current rows: of a key that later runs changed, the last version."""
        rows = self._ledger_rows(feed)
        last = max((i for i, r in enumerate(rows) if r["mode"] == "snapshot"), default=0)
        # Batches applied together share a folder.
        changed = list(dict.fromkeys(r["path"] for r in rows[last:] if r["mode"] == "upsert"))
        paths = list(dict.fromkeys(r["path"] for r in rows[last:] if r["mode"] != "upsert"))
        base = self._read(paths, schema, key)
        if not changed:
            return base
        changes = self.spark.read.parquet(*changed)
        if len(changed) > 1:
            latest = F.max_by(F.struct(*base.columns), VERSION).alias("_row")
            changes = changes.groupBy(key).agg(latest).select("_row.*")
        changes = changes.select(base.columns)
        return base.join(changes.select(key), key, "left_anti").select(base.columns).unionByName(changes)

    def _read(self, paths: list[str], schema, key: str) -> DataFrame:
        """Rows of a table's folders. A bucketed snapshot is read through the catalog, which knows its buckets."""
        buckets = [p for p in paths if bucket_number(p)]
        plain = [p for p in paths if p not in buckets]
        parts = [self.spark.read.schema(schema).parquet(*plain)] if plain else []
        for path in buckets:
            name = "tidemark_" + hashlib.sha256(path.encode()).hexdigest()[:32]
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {bucket_number(path)} BUCKETS LOCATION '{path}'"
            )
            parts.append(self.spark.table(name))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def write_changes(self, feed: str, rows: DataFrame, path: str) -> None:
        """Write new and changed rows as a part of a keyed table; commit it as ``upsert``."""
        rows.withColumn(VERSION, F.lit(len(self._ledger_rows(feed)))).write.parquet(path)

    def compact(self, feed: str, schema, key: str = "email", buckets: int | None = None) -> None:
        """Rewrite a table's parts as one snapshot; run it on a schedule, apart from the loads.

        With ``buckets``, rows are laid out by the hash of ``key`` in so many sorted files. A large batch is then joined to
        them where they lie: only the batch is shuffled, not the store. Once later loads have added parts, readers
        shuffle again until the next call. About a gigabyte a bucket is a good size.
        """
        run_id = self.new_run_id()
        rows, path = self.table(feed, schema), self.path("tables", feed, run_id)
        if buckets:
            path, name = os.path.join(path, f"{BUCKETS}{buckets}"), f"tidemark_write_{uuid.uuid4().hex}"
            placed = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            placed.format("parquet").option("path", path).saveAsTable(name)
            self.spark.sql(f"DROP TABLE {name}")  # of an external table this leaves the files
        else:
            rows.write.parquet(path)
        self.commit(feed, f"compact:{run_id}", run_id, path, "snapshot")

    # -- errors --------------------------------------------------------------------------
    def register_error_log(self, path: str) -> None:
        self.register("errors", path)

    def error_log(self) -> DataFrame:
        """Existing log (if registered) plus every appended document, as ``id, malformacion``."""
        parts = [self.spark.read.schema(ERROR_LOG_SCHEMA).parquet(p).select("id", "malformacion") for p in self.table_paths("errors")]
        appended = self.path("errors")
        if path_exists(self.spark, appended):
            parts.append(self.spark.read.schema(APPENDED_SCHEMA).parquet(appended).select("id", "malformacion"))
        if not parts:
            return self.spark.createDataFrame([], ERROR_LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append_errors(self, documents: DataFrame, run_id: str) -> int:
        """Append documents not yet logged (by error id); returns the first new id.

        Ids continue above every stored id.  Documents whose error id is already
        in the appended log are skipped, so a replayed batch adds nothing.

        A run's documents are usually few next to the log's history: when
        their count is within the broadcast bound, their ids are broadcast
        and the log's id column is only scanned against them, so the
        history is never shuffled; otherwise one shuffled anti join.
        """
        from tidemark.operators.quarantine import next_error_id

        base = next_error_id(self.error_log())
        appended = self.path("errors")
        docs = documents.select("malformacion", "error_id")
        if path_exists(self.spark, appended):
            seen = self.spark.read.schema(APPENDED_SCHEMA).parquet(appended).select("error_id")
            if rows_at_most(docs, DEFAULT_BROADCAST_ROWS):
                logged = seen.join(F.broadcast(docs.select("error_id")), "error_id", "left_semi")
                docs = docs.join(F.broadcast(logged), "error_id", "left_anti")
            else:
                docs = docs.join(seen, "error_id", "left_anti")
        new = docs.select(
            (F.lit(base) + F.monotonically_increasing_id()).alias("id"), "malformacion", "error_id"
        )
        new.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(appended)
        return base

    # -- totals --------------------------------------------------------------------------
    def record_totals(self, totals: DataFrame, run_id: str) -> None:
        totals.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("append").parquet(self.path("totals"))

    def totals(self) -> DataFrame:
        return self.spark.read.parquet(self.path("totals"))


def bucket_number(path: str) -> int | None:
    """Into how many buckets the snapshot at ``path`` is laid out; None for other folders."""
    name = os.path.basename(path)
    return int(name[len(BUCKETS) :]) if name.startswith(BUCKETS) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the cluster's file system has a path; a failure to find out is an error."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
