"""Reports over the stored visitor table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import SENTINEL, VISITOR
from tidemark.functions.times import ntz_literal
from tidemark.operators.mapping import suffix_columns
from tidemark.operators.merge import visitor_changes


def activity_bands(table: DataFrame) -> DataFrame:
    """Visitors and month-active visitors per total-visit band."""
    t = F.col("vistas_totales")
    band = (
        F.when(t.isNull(), F.lit("null"))
        .when(t <= 0, F.lit("0"))
        .when(t == 1, F.lit("1"))
        .when(t <= 4, F.lit("2-4"))
        .when(t <= 9, F.lit("5-9"))
        .when(t <= 49, F.lit("10-49"))
        .otherwise(F.lit("50+"))
    )
    return table.groupBy(band.alias("band")).agg(
        F.count("*").alias("visitors"), F.count_if(F.col("vistas_mes_actual") > 0).alias("active_month")
    )


def _visit_month(text: Column) -> Column:
    """``yyyy-MM`` of a stored ``dd/MM/yyyy HH:mm`` date; null for the sentinel, null or malformed text."""
    ok = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$") & (text != F.lit(SENTINEL))
    return F.when(ok, F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2)))


def first_visit_cohorts(table: DataFrame) -> DataFrame:
    """Visitors per month of first visit: how many, how many came back in a later month, their visits.

    A visitor returned when the last visit falls in a later month than the
    first.  Unknown first visits (sentinel, null) form the null cohort.  The
    months are few, so the aggregate combines on the map side.
    """
    first = _visit_month(F.col("fecha_primera_vista"))
    last = _visit_month(F.col("fecha_ultima_vista"))
    return table.groupBy(first.alias("first_visit_month")).agg(
        F.count("*").alias("visitors"),
        F.count_if(last > first).alias("returned"),
        F.sum("vistas_totales").cast("bigint").alias("visits"),
    )


def engagement_profile(visitors: DataFrame, statistics: DataFrame) -> DataFrame:
    """Visits next to mail engagement for addresses present in both tables."""
    v = visitors.select("email", "vistas_totales", "fecha_ultima_vista")
    s = statistics.select("email", "opens", "clicks", "jyv", "baja")
    return v.join(s, "email", "inner")


def audit_columns(kept: DataFrame, run_id: str, loaded_at) -> DataFrame:
    """Stamp rows with the run id and load time (same on every row of a run)."""
    return kept.withColumns(
        {"run_id": F.lit(run_id), "loaded_at": ntz_literal(loaded_at)}
    )


COUNTERS = list(VISITOR.counter_columns)


def field_changes(kept: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per stored value that a load of ``kept`` overwrites: ``email``, ``field``, ``before`` and ``after`` as text.

    Rows of new addresses and values that stay the same are left out. The stored table
    is joined once; its columns are told apart by a suffix.
    """
    updates = visitor_changes(kept, stored).where("change = 'update'")
    both = updates.join(suffix_columns(stored, "_before", keep=["email"]), "email")
    fields = [c for c in VISITOR.columns if c != "email"]
    pairs = [F.struct(F.lit(c).alias("field"), F.col(f"{c}_before").cast("string").alias("before"), F.col(c).cast("string").alias("after")) for c in fields]
    changed = F.filter(F.array(*pairs), lambda x: ~x.before.eqNullSafe(x.after))
    return both.select("email", F.explode(changed).alias("c")).select("email", "c.*")
