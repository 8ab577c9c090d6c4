"""Validation: normalise feed values and give every row its reject reason.

The prepared frames keep the feed's lineage (``source_file``, ``line_no``)
and raw text next to the normalised and typed values, because rejected rows
are quarantined with the values as read while accepted rows are stored
typed.  ``reason`` is null for an accepted row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import MISSING_ADDRESS, MISSING_DATE, SENTINEL, STATISTICS, VISITOR
from tidemark.functions import (
    counter_ok,
    counter_or_zero,
    is_valid_address,
    normalize_value,
    parse_counter,
    with_date_values,
)

VALUE_SUFFIX = "_value"


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def prepare_visitors(feed: DataFrame) -> DataFrame:
    """Visitor rows with normalised dates, typed counters and a reject reason.

    Accepted: a valid address of at most 255 characters.  Dates that do not
    parse become the sentinel but never reject a row.  Counters that do not
    parse become 0 once stored.
    """
    c = VISITOR
    feed = with_date_values(feed, {f"_dp_{d}": d for d in c.date_columns})
    dates = {d: normalize_value(F.col(f"_dp_{d}")) for d in c.date_columns}
    values = {f"{k}{VALUE_SUFFIX}": counter_or_zero(F.col(k)) for k in c.counter_columns}
    reason = _first_reason(
        [
            ("bad_address", ~is_valid_address(F.col("email"))),
            ("too_long", F.char_length("email") > c.widths["email"]),
        ]
    )
    return feed.withColumns({**dates, **values, "reason": reason}).drop(*[f"_dp_{d}" for d in c.date_columns])


def prepare_statistics(feed: DataFrame) -> DataFrame:
    """Engagement rows with normalised dates, typed counters and a reject reason.

    Reasons, first that applies: an invalid address, an open date that
    normalises to the sentinel, a value wider than its stored column, a
    non-blank counter that is not an integer.  ``badmail`` is recomputed
    from the address test.
    """
    c = STATISTICS
    # First projection: parse each date and counter once; the second refers to the results.
    values = {f"{k}{VALUE_SUFFIX}": parse_counter(F.col(k)) for k in c.counter_columns}
    feed = with_date_values(feed, {f"_dp_{d}": d for d in c.date_columns}).withColumns(values)
    valid = is_valid_address(F.col("email"))
    dates = {d: normalize_value(F.col(f"_dp_{d}")) for d in c.date_columns}
    too_long = F.lit(False)
    for col_name, width in c.widths.items():
        too_long = too_long | F.coalesce(F.char_length(col_name) > width, F.lit(False))
    not_a_number = F.lit(False)
    for k in c.counter_columns:
        blank = F.col(k).isNull() | (F.trim(F.col(k)) == F.lit(""))
        not_a_number = not_a_number | (~blank & F.col(f"{k}{VALUE_SUFFIX}").isNull())
    reason = _first_reason(
        [
            ("bad_address", ~valid),
            ("no_open_date", dates["fecha_open"] == F.lit(SENTINEL)),
            ("too_long", too_long),
            ("not_a_number", not_a_number),
        ]
    )
    out = feed.withColumns({**dates, "badmail_flag": ~valid, "reason": reason})
    return out.drop(*[f"_dp_{d}" for d in c.date_columns])


def visitor_stored_columns() -> list[Column]:
    """Prepared visitor columns as stored: normalised dates and non-null counters."""
    c = VISITOR
    return [F.col("email"), *[F.col(d) for d in c.date_columns], *[F.col(f"{k}{VALUE_SUFFIX}").alias(k) for k in c.counter_columns]]


def statistics_stored_columns() -> list[Column]:
    """Prepared engagement columns as stored: badmail false, dates normalised, counters typed."""
    cols = []
    for k in STATISTICS.columns:
        if k == "badmail":
            cols.append(F.lit(False).alias("badmail"))
        elif k in STATISTICS.counter_columns:
            cols.append(F.col(f"{k}{VALUE_SUFFIX}").alias(k))
        else:
            cols.append(F.col(k))
    return cols


def visitor_stored_shape(prepared: DataFrame) -> DataFrame:
    return prepared.select(*visitor_stored_columns())


def statistics_stored_shape(prepared: DataFrame) -> DataFrame:
    return prepared.select(*statistics_stored_columns())


def strict_split(feed: DataFrame, key: str, date_columns: tuple[str, ...]) -> DataFrame:
    """The design's strict rule as a label: reject a missing key or any unusable date.

    A key is missing when null or empty; a date is unusable when it
    normalises to the sentinel (null, invalid text or the sentinel itself).
    There is no address-shape test.
    """
    bad = F.col(key).isNull() | (F.col(key) == F.lit(""))
    parts = with_date_values(feed, {f"_dp_{d}": d for d in date_columns})
    for d in date_columns:
        bad = bad | (normalize_value(F.col(f"_dp_{d}")) == F.lit(SENTINEL))
    return parts.withColumn("accepted", ~bad).drop(*[f"_dp_{d}" for d in date_columns])


def fill_missing(feed: DataFrame) -> DataFrame:
    """The design's defaults: a null address becomes 'missing', null visit dates '1000-01-01'."""
    defaults = {"email": MISSING_ADDRESS}
    defaults.update({d: MISSING_DATE for d in VISITOR.date_columns})
    return feed.fillna(defaults)


def contract_violations(feed: DataFrame) -> DataFrame:
    """One row per feed row and breached column of the stored engagement table.

    Over-wide text gives ``too_long`` with its length; a counter that is
    neither blank nor an integer gives ``not_a_number``.  Nulls never breach.
    """
    checks = []
    for col_name, width in STATISTICS.widths.items():
        n = F.char_length(col_name)
        checks.append(
            F.when(n > width, F.struct(F.lit(col_name).alias("column"), F.lit("too_long").alias("problem"), n.alias("length")))
        )
    for k in STATISTICS.counter_columns:
        checks.append(
            F.when(
                ~counter_ok(F.col(k)),
                F.struct(F.lit(k).alias("column"), F.lit("not_a_number").alias("problem"), F.lit(None).cast("int").alias("length")),
            )
        )
    breaches = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        feed.select("source_file", "line_no", F.explode(breaches).alias("b"))
        .select("source_file", "line_no", F.col("b.column").alias("column"), F.col("b.problem").alias("problem"), F.col("b.length").alias("length"))
    )


def apply_rules(
    df: DataFrame,
    derive: Mapping[str, Column] | None = None,
    reject: Mapping[str, Column] | None = None,
    reason_col: str = "reject_reason",
) -> DataFrame:
    """Caller-defined rules as columns: add derived columns, then label the first failing rule.

    ``derive`` maps new column names to expressions (evaluated together, so
    they see the input columns); ``reject`` maps a reason to a condition that
    rejects the row, tried in order.  The reason is null for kept rows.  The
    built-in feed validations are presets of this shape.
    """
    out = df.withColumns(dict(derive or {}))
    rules = [(name, F.coalesce(cond, F.lit(False))) for name, cond in (reject or {}).items()]
    return out.withColumn(reason_col, _first_reason(rules) if rules else F.lit(None).cast("string"))
