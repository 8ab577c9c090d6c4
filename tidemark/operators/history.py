"""All states of stored visitor rows over a sequence of feed files, folded in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.contracts import VISITOR

LARGEST = (1 << 63) - 1
FIRST, LAST = VISITOR.date_columns


def file_order(files: DataFrame, feed: str) -> DataFrame:
    """``source_file`` and the time it first landed, of one feed; later deliveries of a name don't count."""
    return files.where(F.col("feed") == feed).groupBy(F.col("file_name").alias("source_file")).agg(F.min("landed_at").alias("valid_from"))


def visitor_versions(kept: DataFrame, landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every state of each stored visitor row, with its validity period.

    ``kept`` has one row (stored columns and ``source_file``) per address and file,
    ``landed`` the ``valid_from`` of each file, ``stored`` the table before the first file. Files
    apply in order of ``valid_from``, then name; files that ``landed`` lacks come last.

    A load keeps the first visit, takes the new last visit and adds 1 to the counters, so
    the n-th version is the first one, n - 1 higher, with its own file's last visit. One window
    over at most a row per address and file gives all versions at once, instead of one load per file.
    """
    base = stored.select(*VISITOR.columns, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(0).alias("_from"))
    files = kept.join(landed, "source_file", "left").select(*VISITOR.columns, "source_file", "valid_from", F.lit(1).alias("_from"))
    order = Window.partitionBy("email").orderBy("_from", F.col("valid_from").asc_nulls_last(), "source_file")
    numbered = base.union(files).withColumns(
        {
            "version": F.row_number().over(order).cast("long"),
            "valid_to": F.lead("valid_from").over(order),
            "is_current": F.lead("_from").over(order).isNull(),
            **{f"_{c}": F.first(c).over(order) for c in (FIRST, *VISITOR.counter_columns)},
        }
    )
    more = F.col("version") - 1
    counters = [F.when(F.col(f"_{c}") > LARGEST - more, LARGEST).otherwise(F.col(f"_{c}") + more).alias(c) for c in VISITOR.counter_columns]
    return numbered.select("email", "version", F.col(f"_{FIRST}").alias(FIRST), LAST, *counters, "source_file", "valid_from", "valid_to", "is_current")
