"""Load feed files as they land, each file as a batch of its own and once.

The landing folder is read as a file stream.  ``foreachBatch`` applies each
file with the same daily load as a batch run (validation, quarantine, merge,
totals), against the warehouse table as the previous file left it; files that
have piled up are applied in one run with the same result.  Exactly-once holds at two levels:

* the stream checkpoint records which files were handed to a batch, so a
  restart resumes after the last committed one;
* the warehouse ledger records every applied file name with its table
  write, so a batch replayed after a crash, or a re-delivered file name,
  is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.contracts import FeedContract
from tidemark.operators.util import short_table
from tidemark.plans.loads import run_loads_together, run_statistics_load, run_visitor_load
from tidemark.plans.warehouse import Warehouse


def feed_row_schema(contract: FeedContract) -> T.StructType:
    """Parsed feed rows: every contract column as text plus file name and line number."""
    return T.StructType(
        list(contract.feed_schema.fields)
        + [T.StructField("source_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    )


def file_batch_id(feed: str, source_file: str) -> str:
    return f"{feed}-file:{source_file}"


def _apply_files(wh: Warehouse, contract: FeedContract, order: Callable[[list[str]], list[str]] | None, alone: Collection[str]):
    feed = contract.name
    load = run_visitor_load if feed == "visitor" else run_statistics_load

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # A name that landed twice counts with its first delivery.
        landed = F.min(F.struct("_landed", "_path")).alias("first")
        first = {r["source_file"]: r["first"] for r in batch.where("source_file IS NOT NULL").groupBy("source_file").agg(landed).collect()}
        names = order(list(first)) if order else sorted(first, key=lambda n: (*first[n], n))
        applied = wh.applied_batches(feed)
        names = [n for n in names if file_batch_id(feed, n) not in applied]
        for _, run in groupby(enumerate(names), lambda x: x[0] if x[1] in alone else None):
            ids = {n: file_batch_id(feed, n) for _, n in run}
            deliveries = short_table(batch.sparkSession, [(n, first[n]["_path"]) for n in ids], "source_file string, _path string")
            rows = batch.join(F.broadcast(deliveries), ["source_file", "_path"], "left_semi").select(feed_row_schema(contract).names)
            if len(ids) == 1:
                load(wh, rows, batch_id=next(iter(ids.values())))
            else:
                run_loads_together(wh, rows, contract, ids)

    return apply


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    contract: FeedContract,
    wh: Warehouse,
    checkpoint: str,
    order: Callable[[list[str]], list[str]] | None = None,
    files_per_trigger: int = 1,
    alone: Collection[str] = (),
) -> None:
    """Run the ingest stream over everything landed so far, then stop.

    ``availableNow`` processes all files present at start in batches of
    ``files_per_trigger`` files, oldest first, and ends; a scheduler (or a
    ``processingTime`` trigger in a long-running job) runs it again later.
    Each landed file holds a feed file whole. The files of a trigger are loaded in one run and count together,
    which is much faster if many are waiting; those named in ``alone`` get a run of their own, so that a
    failure there holds back no file before them.
    """
    stream = (
        spark.readStream.schema(feed_row_schema(contract))
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select("*", F.col("_metadata.file_modification_time").alias("_landed"), F.col("_metadata.file_path").alias("_path"))
    )
    query = (
        stream.writeStream.foreachBatch(_apply_files(wh, contract, order, alone))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
