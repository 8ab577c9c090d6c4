"""Who may be mailed: exclusion marks of all tables, merged on the cleaned address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_valid_address

MARKS = ("in_visitors", "in_statistics", "unsubscribed", "bounced")


def _says(column: str, value: str) -> Column:
    """Whether a text is ``value``, ignoring case and surrounding spaces."""
    return F.coalesce(F.upper(F.trim(column)) == value, F.lit(False))


def _marked(rows: DataFrame, **marks: Column) -> DataFrame:
    return rows.select(F.lower(F.trim("email")).alias("email"), *[marks.get(m, F.lit(False)).alias(m) for m in MARKS])


def mailing_decisions(visitors: DataFrame, statistics: DataFrame, mail_feed: DataFrame, mail_store: DataFrame, hits: DataFrame) -> DataFrame:
    """``invalid``, ``unsubscribed``, ``bounced`` or ``send`` for every address of the two loaded tables.

    Addresses compare without surrounding spaces and case, so no spelling escapes
    an opt-out. One mark is enough, even in a row that a load rejects: ``baja`` 'SI' in the
    engagement feed or its stored table, an ``unsubscribe`` hit, or ``badmail`` 'HARD' in the
    feed. Rows without a mark are dropped in the scans; the rest meets in one aggregate,
    which adds up partly before its shuffle, so a common address doesn't fill one task.
    """
    out, hard, yes = _says("baja", "SI"), _says("badmail", "HARD"), F.lit(True)
    parts = [
        _marked(visitors, in_visitors=yes),
        _marked(statistics, in_statistics=yes),
        _marked(mail_store.where(out), unsubscribed=yes),
        _marked(mail_feed.where(out | hard), unsubscribed=out, bounced=hard),
        _marked(hits.where(_says("event_type", "UNSUBSCRIBE")), unsubscribed=yes),
    ]
    every = reduce(DataFrame.union, parts).groupBy("email").agg(*[F.bool_or(m).alias(m) for m in MARKS])
    decision = (
        F.when(~is_valid_address("email"), "invalid").when(F.col("unsubscribed"), "unsubscribed").when(F.col("bounced"), "bounced").otherwise("send")
    )
    return every.where("in_visitors or in_statistics").select("email", decision.alias("decision"), "in_visitors", "in_statistics")
