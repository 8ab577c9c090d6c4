"""One feed batch, validated and deduplicated, as the shared core of every load.

``visitor_batch`` and ``statistics_batch`` return the feed rows with their
normalised values, ``occurrence`` (copy number), ``kept`` (the one row per
address that is loaded) and ``reason`` (why a row is not loaded, null for
kept rows).  Everything else - the stored table after a load, the changed
rows, the error documents and the control totals - is a projection or a
join of this frame, so one plan feeds them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import STATISTICS, VISITOR
from tidemark.functions import date_sort_key
from tidemark.operators.dedupe import best_rows, mark_kept
from tidemark.operators.merge import more
from tidemark.operators.quarantine import error_documents, statistics_payload, visitor_payload
from tidemark.operators.util import short_table
from tidemark.operators.validate import (
    prepare_statistics,
    prepare_visitors,
    statistics_stored_columns,
    statistics_stored_shape,
    visitor_stored_columns,
    visitor_stored_shape,
)

TOTALS_SCHEMA = "feed string, read long, rejected long, duplicates long, inserted long, updated long, skipped long, balanced boolean"


def _finish(marked: DataFrame) -> DataFrame:
    reason = F.coalesce(F.col("reason"), F.when(~F.col("kept"), F.lit("duplicate_key")))
    return marked.withColumn("reason", reason)


def mark_visitors(prepared: DataFrame, collation: str | None = None, per: Sequence[str] = ()) -> DataFrame:
    """Mark prepared visitor rows kept or rejected; latest last visit wins per address (and value of ``per``)."""
    precedence = [date_sort_key(F.col("fecha_ultima_vista")), F.col("source_file"), F.col("line_no")]
    return _finish(mark_kept(prepared, "email", precedence, eligible=F.col("reason").isNull(), collation=collation, per=per))


def mark_statistics(prepared: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Mark prepared engagement rows kept or rejected; latest open date wins per address (and value of ``per``)."""
    precedence = [date_sort_key(F.col("fecha_open")), F.col("source_file"), F.col("line_no")]
    return _finish(mark_kept(prepared, "email", precedence, eligible=F.col("reason").isNull(), per=per))


def visitor_batch(feed: DataFrame, collation: str | None = None) -> DataFrame:
    """Visitor feed rows marked kept or rejected; latest last visit wins per address."""
    return mark_visitors(prepare_visitors(feed), collation)


def statistics_batch(feed: DataFrame) -> DataFrame:
    """Engagement feed rows marked kept or rejected; latest open date wins per address."""
    return mark_statistics(prepare_statistics(feed))


def _visitor_precedence():
    return [date_sort_key(F.col("fecha_ultima_vista")), F.col("source_file"), F.col("line_no")]


def _statistics_precedence():
    return [date_sort_key(F.col("fecha_open")), F.col("source_file"), F.col("line_no")]


def visitor_kept_rows(feed: DataFrame, collation: str | None = None, lineage: bool = False) -> DataFrame:
    """Only the kept visitor rows (stored shape), from one partial aggregate per address.

    ``lineage`` adds the kept row's ``source_file`` and ``line_no``.
    """
    cols = visitor_stored_columns() + ([F.col("source_file"), F.col("line_no")] if lineage else [])
    eligible = F.col("reason").isNull()
    return best_rows(prepare_visitors(feed), "email", _visitor_precedence(), cols, eligible, collation)


def visitor_kept_by_file(feed: DataFrame) -> DataFrame:
    """The rows kept if each feed file is a batch of its own (stored shape and ``source_file``)."""
    cols = [*visitor_stored_columns(), F.col("source_file")]
    return best_rows(prepare_visitors(feed), "email", _visitor_precedence(), cols, F.col("reason").isNull(), per=["source_file"])


def statistics_kept_rows(feed: DataFrame) -> DataFrame:
    """Only the kept engagement rows (stored shape), from one partial aggregate per address."""
    eligible = F.col("reason").isNull()
    return best_rows(prepare_statistics(feed), "email", _statistics_precedence(), statistics_stored_columns(), eligible)


def visitor_kept(batch: DataFrame) -> DataFrame:
    return visitor_stored_shape(batch.where(F.col("kept")))


def statistics_kept(batch: DataFrame) -> DataFrame:
    return statistics_stored_shape(batch.where(F.col("kept")))


def _in_order(batch: DataFrame, files: Sequence[str]) -> DataFrame:
    """Kept rows with their file's place in ``files``."""
    places = short_table(batch.sparkSession, enumerate(files), "_place int, source_file string")
    return batch.where(F.col("kept")).join(F.broadcast(places), "source_file")


def visitor_kept_in_order(batch: DataFrame, files: Sequence[str]) -> DataFrame:
    """One row per address for all loads of a batch whose rows are kept per file, and their number as ``loads``.

    It is the row that these loads, one file after the other, leave of an address that wasn't stored before:
    the first file's, with the last file's last visit and 1 more in the counters for each file after the first.
    """
    first, last = VISITOR.date_columns
    rows = _in_order(batch, files).select(*visitor_stored_columns(), "_place")
    folded = rows.groupBy("email").agg(
        F.min_by(F.struct(first, *VISITOR.counter_columns), "_place").alias("_first"),
        F.max_by(F.struct(last), "_place").alias("_last"),
        F.count("*").alias("loads"),
    )
    counters = [more(F.col(f"_first.{c}"), F.col("loads") - 1).alias(c) for c in VISITOR.counter_columns]
    values = {first: F.col(f"_first.{first}"), last: F.col(f"_last.{last}")}
    return folded.select("email", *[v.alias(c) for c, v in values.items()], *counters, "loads").select(*VISITOR.columns, "loads")


def statistics_kept_in_order(batch: DataFrame, files: Sequence[str]) -> DataFrame:
    """Of each address the row kept in the first of ``files`` that has one; later loads never change it."""
    rows = _in_order(batch, files).select(*statistics_stored_columns(), "_place")
    first = rows.groupBy("email").agg(F.min_by(F.struct(*STATISTICS.columns), "_place").alias("_first"))
    return first.select("_first.*")


def visitor_errors(batch: DataFrame) -> DataFrame:
    return error_documents(batch.where(~F.col("kept")), "visitor", visitor_payload())


def statistics_errors(batch: DataFrame) -> DataFrame:
    return error_documents(batch.where(~F.col("kept")), "statistics", statistics_payload())


def observed_batch(batch: DataFrame, seen: Observation) -> DataFrame:
    """The batch, with its rows counted as it is written."""
    duplicate = F.col("reason") == F.lit("duplicate_key")
    return batch.observe(
        seen,
        F.count("*").alias("read"),
        F.count_if(F.col("reason").isNotNull() & ~duplicate).alias("rejected"),
        F.count_if(duplicate).alias("duplicates"),
        F.count_if("kept").alias("kept"),
    )


def control_totals(spark: SparkSession, feed: str, batch: dict[str, int], applied: dict[str, int]) -> DataFrame:
    """Rows read, rejected, duplicate, inserted, updated and skipped, and whether they add up.

    ``batch`` and ``applied`` are what the writes of the batch and of the table's part counted, so
    nothing is read again. An engagement load skips known addresses, so what it kept and didn't insert counts as skipped.
    """
    read, rejected, duplicates, kept = (batch.get(k, 0) for k in ("read", "rejected", "duplicates", "kept"))
    inserted, updated = applied.get("inserted", 0), applied.get("updated", 0)
    skipped = kept - inserted if feed == "statistics" else 0
    balanced = read == rejected + duplicates + inserted + updated + skipped
    row = (feed, read, rejected, duplicates, inserted, updated, skipped, balanced)
    return short_table(spark, [row], TOTALS_SCHEMA)
