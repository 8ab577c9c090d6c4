"""Table checks: stored-table audits, case collisions and per-file quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import SENTINEL, STATISTICS, VISITOR
from tidemark.functions import counter_ok, fold_address, is_valid_address, normalize_value, with_date_values


def _problems(table: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per key and problem found (each problem once per key)."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return table.select("email", F.explode(F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))).alias("problem"))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _bad_date(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != normalize_value(F.col(f"_dp_{c}")))


def _with_parts(table: DataFrame, columns) -> DataFrame:
    return with_date_values(table, {f"_dp_{c}": c for c in columns})


def audit_visitor_table(table: DataFrame) -> DataFrame:
    """Key shape and width, date format, sentinels, nulls, counter order and sign."""
    total, year, month = VISITOR.counter_columns
    checks = [
        ("bad_address", ~is_valid_address("email")),
        ("too_long", F.char_length("email") > VISITOR.widths["email"]),
        ("bad_date", _any([_bad_date(c) for c in VISITOR.date_columns])),
        ("sentinel_date", _any([F.col(c) == F.lit(SENTINEL) for c in VISITOR.date_columns])),
        ("null_value", _any([F.col(c).isNull() for c in VISITOR.columns if c != "email"])),
        ("counter_order", _any([F.col(year) > F.col(total), F.col(month) > F.col(year)])),
        ("negative", _any([F.col(c) < 0 for c in VISITOR.counter_columns])),
    ]
    return _problems(_with_parts(table, VISITOR.date_columns), checks)


def audit_statistics_table(table: DataFrame) -> DataFrame:
    """Key shape, widths, date format, open date, recomputed bounce flag and null counters."""
    checks = [
        ("bad_address", ~is_valid_address("email")),
        ("too_long", _any([F.char_length(c) > w for c, w in STATISTICS.widths.items()])),
        ("bad_date", _any([_bad_date(c) for c in STATISTICS.date_columns])),
        ("no_open_date", F.col("fecha_open").isNull() | (F.col("fecha_open") == F.lit(SENTINEL))),
        ("badmail_not_false", F.col("badmail").isNull() | F.col("badmail")),
        ("null_counter", _any([F.col(c).isNull() for c in STATISTICS.counter_columns])),
    ]
    return _problems(_with_parts(table, STATISTICS.date_columns), checks)


def case_collisions(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Addresses that only differ by case or surrounding white space.

    Raw texts are first reduced to one row each (partial aggregation), so a
    heavily repeated address costs one row before the grouping by folded
    text.
    """
    s = stored.select("email", F.lit(1).alias("is_stored"))
    f = feed.where(is_valid_address("email")).select("email", F.lit(0).alias("is_stored"))
    raw = s.unionByName(f).groupBy("email").agg(F.max("is_stored").alias("is_stored"))
    return (
        raw.groupBy(fold_address("email").alias("folded"))
        .agg(F.sort_array(F.collect_list("email")).alias("variants"), F.sum("is_stored").cast("int").alias("stored"))
        .where(F.size("variants") >= 2)
    )


def file_quality(feed: DataFrame, feed_name: str) -> DataFrame:
    """Rows, distinct and invalid addresses, sentinel dates and unusable counters per file."""
    contract = VISITOR if feed_name == "visitor" else STATISTICS
    feed = _with_parts(feed, contract.date_columns)
    sentinel_cells = sum(
        (F.when(normalize_value(F.col(f"_dp_{c}")) == F.lit(SENTINEL), 1).otherwise(0) for c in contract.date_columns),
        F.lit(0),
    )
    bad_cells = sum((F.when(~counter_ok(F.col(c)), 1).otherwise(0) for c in contract.counter_columns), F.lit(0))
    return feed.groupBy("source_file").agg(
        F.lit(feed_name).alias("feed"),
        F.count("*").alias("rows"),
        F.count_distinct("email").alias("distinct_emails"),
        F.count_if(~is_valid_address("email")).alias("invalid_emails"),
        F.sum(sentinel_cells).cast("bigint").alias("sentinel_dates"),
        F.sum(bad_cells).cast("bigint").alias("bad_counters"),
    )
