"""End-to-end daily loads with their sinks.

A load validates one batch, quarantines its rejects, writes the next table
and records control totals, in that order:

1. rows of files that a committed run has applied are left out, so a rerun
   or a re-delivered file changes nothing;
2. the validated batch is written once to staging - it feeds the errors,
   the table and the totals, and cutting lineage there means a lost
   executor recomputes from the staged files, not from the raw feed;
3. error documents are appended before the table is written, so a failed
   table write still leaves its errors logged;
4. each table gains a part: the visitor table its new and changed rows, the
   statistics table unseen keys; stored rows are never rewritten;
5. control totals, counted while the batch and the part were written, are
   stored with the run id, and the ledger row commits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.contracts import STATISTICS, VISITOR, FeedContract
from tidemark.operators.merge import new_records, visitor_changes
from tidemark.operators.quarantine import corrupt_line_documents
from tidemark.operators.validate import prepare_statistics, prepare_visitors
from tidemark.plans import batches
from tidemark.plans.warehouse import Warehouse, path_exists
from tidemark.sources.landed import as_feed_rows, parse_landed


BACKUP_SCHEMA = "file_name string, line_no bigint, line string, run_date date"


@dataclass
class LoadResult:
    feed: str
    batch_id: str
    run_id: str
    applied: bool
    table: DataFrame


# Largest kept batch, in bytes, that is broadcast to the stored table's executors.
BROADCAST_BATCH_BYTES = 256 * 1024 * 1024


def max_row_bytes(contract: FeedContract) -> int:
    """Upper bound of one stored row's size: every text at its width, 4 bytes per character."""
    size = 64
    for c in contract.columns:
        t = contract.stored_types.get(c)
        size += 8 if t is not None else 4 * contract.widths.get(c, 16)
    return size


def fits_broadcast(kept: int, contract: FeedContract) -> bool:
    """Whether so many kept rows of a batch stay within the byte bound."""
    return kept * max_row_bytes(contract) <= BROADCAST_BATCH_BYTES


def stage(wh: Warehouse, frame: DataFrame, run_id: str, name: str) -> DataFrame:
    path = wh.path("staging", run_id, name)
    frame.write.mode("errorifexists").parquet(path)
    return wh.spark.read.parquet(path)


def _staged_batch(wh: Warehouse, feed: DataFrame, run_id: str, prepare, mark) -> tuple[DataFrame, dict[str, int]]:
    """Validate once into staging, then mark kept rows from the staged copy; also what the batch counts.

    Marking reads the validated rows twice (the per-address winners and the
    rows themselves); staging them first means the validation expressions
    run once per feed row.
    """
    prepared = stage(wh, prepare(feed), run_id, "prepared")
    seen = Observation()
    staged = stage(wh, batches.observed_batch(mark(prepared), seen), run_id, "batch")
    return staged, seen.get


def _to_apply(wh: Warehouse, name: str, feed: DataFrame, batch_id: str | None, run_id: str) -> tuple[DataFrame | None, str]:
    """The rows still to load, None if there is nothing to do, and the batch's id in the ledger."""
    if batch_id and wh.applied(name, batch_id):
        return None, batch_id
    rows = wh.new_rows(name, feed)
    if rows is not feed and rows.isEmpty():
        return None, batch_id or ""
    return rows, batch_id or f"{name}:{run_id}"


def run_visitor_load(
    wh: Warehouse, feed: DataFrame, batch_id: str | None = None, merge: str = "design", collation: str | None = None
) -> LoadResult:
    """Validate, quarantine and upsert one visitor batch into the warehouse table.

    ``collation`` (for example ``UNICODE_CI_AI``) makes the address key
    ignore case and accents, as a database's default collation may; by
    default addresses compare exactly.
    """
    run_id = wh.new_run_id()
    feed, batch_id = _to_apply(wh, "visitor", feed, batch_id, run_id)
    stored = wh.table("visitor", VISITOR.stored_schema)
    if feed is None:
        return LoadResult("visitor", batch_id, "", False, stored)
    staged, counts = _staged_batch(wh, feed, run_id, prepare_visitors, lambda p: batches.mark_visitors(p, collation))
    wh.append_errors(batches.visitor_errors(staged), run_id)
    kept = batches.visitor_kept(staged)
    out = wh.path("tables", "visitor", run_id)
    applied, insert = Observation(), F.col("change") == "insert"
    changes = visitor_changes(kept, stored, merge, collation, fits_broadcast(counts.get("kept", 0), VISITOR))
    changes = changes.observe(applied, F.count_if(insert).alias("inserted"), F.count_if(~insert).alias("updated"))
    wh.write_changes("visitor", changes.drop("change"), out)
    wh.record_totals(batches.control_totals(wh.spark, "visitor", counts, applied.get), run_id)
    wh.record_files("visitor", staged, run_id)
    wh.commit("visitor", batch_id, run_id, out, "upsert")
    return LoadResult("visitor", batch_id, run_id, True, wh.table("visitor", VISITOR.stored_schema))


def run_statistics_load(wh: Warehouse, feed: DataFrame, batch_id: str | None = None) -> LoadResult:
    """Validate, quarantine and insert the unseen keys of one engagement batch."""
    run_id = wh.new_run_id()
    feed, batch_id = _to_apply(wh, "statistics", feed, batch_id, run_id)
    stored = wh.table("statistics", STATISTICS.stored_schema)
    if feed is None:
        return LoadResult("statistics", batch_id, "", False, stored)
    staged, counts = _staged_batch(wh, feed, run_id, prepare_statistics, batches.mark_statistics)
    wh.append_errors(batches.statistics_errors(staged), run_id)
    out = wh.path("tables", "statistics", run_id)
    applied = Observation()
    new = new_records(batches.statistics_kept(staged), stored, small_batch=fits_broadcast(counts.get("kept", 0), STATISTICS))
    new.observe(applied, F.count("*").alias("inserted")).write.parquet(out)
    wh.record_totals(batches.control_totals(wh.spark, "statistics", counts, applied.get), run_id)
    wh.record_files("statistics", staged, run_id)
    wh.commit("statistics", batch_id, run_id, out, "append")
    return LoadResult("statistics", batch_id, run_id, True, wh.table("statistics", STATISTICS.stored_schema))


def run_loads_together(wh: Warehouse, feed: DataFrame, contract: FeedContract, batch_ids: dict[str, str]) -> None:
    """Load several feed files in one run, with the same result as one load per file.

    ``batch_ids`` has the id of each file's batch by file name, in the order in which the files apply. Each file has
    its own kept rows and errors. What the loads do to an address one after the other is worked out in one
    aggregate, so many small files cost no more than a large one. All batches count at once, or none.
    """
    name, run_id = contract.name, wh.new_run_id()
    visitors, files = name == VISITOR.name, list(batch_ids)
    prepare, mark = (prepare_visitors, batches.mark_visitors) if visitors else (prepare_statistics, batches.mark_statistics)
    staged, counts = _staged_batch(wh, wh.new_rows(name, feed), run_id, prepare, lambda p: mark(p, per=["source_file"]))
    wh.append_errors((batches.visitor_errors if visitors else batches.statistics_errors)(staged), run_id)
    out, applied = wh.path("tables", name, run_id), Observation()
    stored, small = wh.table(name, contract.stored_schema), fits_broadcast(counts.get("kept", 0), contract)
    if visitors:
        changes = visitor_changes(batches.visitor_kept_in_order(staged, files), stored, small_batch=small)
        inserted = F.count_if(F.col("change") == "insert")
        changes = changes.observe(applied, inserted.alias("inserted"), (F.coalesce(F.sum("loads"), F.lit(0)) - inserted).alias("updated"))
        wh.write_changes(name, changes.drop("change", "loads"), out)
    else:
        new = new_records(batches.statistics_kept_in_order(staged, files), stored, small_batch=small)
        new.observe(applied, F.count("*").alias("inserted")).write.parquet(out)
    wh.record_totals(batches.control_totals(wh.spark, name, counts, applied.get), run_id)
    wh.record_files(name, staged, run_id)
    wh.commit_together(name, batch_ids.values(), run_id, out, "upsert" if visitors else "append")


def backup_raw_lines(wh: Warehouse, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Append landed lines not yet backed up, partitioned by their file's run date.

    Existing days are never rewritten: files already in the backup are
    skipped, and new rows only add files under their ``run_date`` folder.
    """
    dest = wh.path("backup")
    run_dates = files.select("file_name", "run_date").distinct()
    rows = lines.join(run_dates, "file_name", "left").select("run_date", "file_name", "line_no", "line")
    if path_exists(wh.spark, dest):
        done = wh.spark.read.schema(BACKUP_SCHEMA).parquet(dest).select("file_name").distinct()
        rows = rows.join(done, "file_name", "left_anti")
    rows.write.mode("append").partitionBy("run_date").parquet(dest)
    return wh.spark.read.schema(BACKUP_SCHEMA).parquet(dest).select("run_date", "file_name", "line_no", "line")


def run_landed_load(wh: Warehouse, lines: DataFrame, files: DataFrame, contract: FeedContract, batch_id: str | None = None) -> LoadResult:
    """Load a feed's landed lines; those that can't be split go to the error log with their file, number and text."""
    parsed = parse_landed(lines, files, contract, with_text=True)
    wh.append_errors(corrupt_line_documents(parsed, contract.name), wh.new_run_id())
    load = run_visitor_load if contract.name == VISITOR.name else run_statistics_load
    return load(wh, as_feed_rows(parsed, contract), batch_id=batch_id)
