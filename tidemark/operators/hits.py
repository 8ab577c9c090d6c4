"""Hit-log analytics: visits, pivots, sessions, arrival delays and shared IPs.

Hits are deduplicated on ``hit_id`` first (re-delivered copies are
identical).  Every grouping by address aggregates partially on the map side,
so an address holding a large share of the log is summed in pieces rather
than in one task; sessions are built within each day of an address and joined
across midnight afterwards for the same reason.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import ntz_literal, seconds_between
from tidemark.operators.components import connected_components
from tidemark.operators.util import DEFAULT_BROADCAST_ROWS, broadcast_if_small, rows_at_most

# Event types the site and mail trackers emit.
EVENT_TYPES = ("page_view", "landing", "add_to_cart", "checkout", "purchase", "open", "click", "unsubscribe")

SESSION_GAP = "INTERVAL 30 MINUTES"


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``.

    Re-delivered copies carry identical values, so removing duplicate rows
    over the selected columns is the same as keeping one row per id - and it
    plans as a hash aggregate on the row itself, where keeping the first row
    per id would need a sort-based aggregate of the text columns.
    """
    return hits.distinct()


def minute_text(ts: Column) -> Column:
    """``dd/MM/yyyy HH:mm`` of a timestamp_ntz, built from its fields (no zone involved)."""
    return F.format_string("%02d/%02d/%04d %02d:%02d", F.dayofmonth(ts), F.month(ts), F.year(ts), F.hour(ts), F.minute(ts))


def visits_from_hits(hits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """First and last visit and calendar-correct total, year and month counts per address."""
    cutoff = ntz_literal(as_of)
    h = distinct_hits(hits.select("hit_id", "email", "hit_ts")).where(F.col("email").isNotNull() & (F.col("hit_ts") <= cutoff))
    in_year = F.year("hit_ts") == as_of.year
    in_month = in_year & (F.month("hit_ts") == as_of.month)
    agg = h.groupBy("email").agg(
        F.min("hit_ts").alias("first"),
        F.max("hit_ts").alias("last"),
        F.count("*").alias("vistas_totales"),
        F.count_if(in_year).alias("vistas_anio_actual"),
        F.count_if(in_month).alias("vistas_mes_actual"),
    )
    return agg.select(
        "email",
        minute_text(F.col("first")).alias("fecha_primera_vista"),
        minute_text(F.col("last")).alias("fecha_ultima_vista"),
        "vistas_totales",
        "vistas_anio_actual",
        "vistas_mes_actual",
    )


def pivot_counts(df: DataFrame, key: str, column: Column, values: tuple[str, ...]) -> DataFrame:
    """One row per key with one count column per listed value (0 when none)."""
    return (
        df.withColumn("_pivot", column)
        .groupBy(key)
        .pivot("_pivot", list(values))
        .count()
        .fillna(0, subset=list(values))
    )


def event_type_pivot(hits: DataFrame) -> DataFrame:
    """Hit counts per address and lower-cased event type."""
    h = distinct_hits(hits.select("hit_id", "email", "event_type")).where(F.col("email").isNotNull())
    out = pivot_counts(h, "email", F.lower("event_type"), EVENT_TYPES)
    return out.select("email", *[F.col(t).cast("bigint").alias(t) for t in EVENT_TYPES])


PIECE = ("email", "_day", "_hour", "_half")


def with_pieces(hits: DataFrame) -> DataFrame:
    """Hits with the half-hour of their address that they fall in. It is no longer than the session gap, so no session ends inside."""
    # From the timestamp's own fields, so no time zone is involved.
    return hits.withColumns({"_day": F.to_date("hit_ts"), "_hour": F.hour("hit_ts"), "_half": (F.minute("hit_ts") >= 30).cast("int")})


def session_starts(rows: DataFrame, start: str, end: str, *within: str) -> DataFrame:
    """Add the ``session_start`` of rows that each span an address's hits from ``start`` to ``end``.

    No row may hold a gap that splits a session. With ``within`` (such as the day), sessions also end where these columns change.
    """
    w2 = Window.partitionBy("email", *within).orderBy(start)
    prev_end = F.max(end).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = F.when(prev_end.isNull() | (F.col(start) > prev_end + F.expr(SESSION_GAP)), F.col(start))
    return (
        rows.withColumn("_new", starts_new)
        .withColumn("session_start", F.max("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_new")
    )


def visit_sessions(hits: DataFrame) -> DataFrame:
    """Sessions per address: a new one starts after more than 30 minutes without a hit.

    1. Hits are dealt out once, by address and day, so a busy address is
       spread over its days.  Copies are dropped and each day is split into
       sessions where the hits then lie.
    2. A session can only go on past midnight if the address has hits in the
       last half-hour of a day and in the first of the next.  Only days with
       hits in these half-hours are compared with their neighbours, by one row
       per session.
    3. Hits are summed per session and page, then per session, both combined
       on the map side, so a session of any length is summed in pieces.

    The later steps read the checkpointed hits, so these are read, dealt out
    and deduplicated once.
    """
    h = hits.select("hit_id", "email", "hit_ts", "page", F.to_date("hit_ts").alias("day"))
    h = distinct_hits(h.where(F.col("email").isNotNull() & F.col("hit_ts").isNotNull()).repartition("email", "day"))
    h = with_pieces(session_starts(h, "hit_ts", "hit_ts", "day"))
    near_midnight = (2 * F.col("_hour") + F.col("_half")).isin(0, 47)
    h = h.withColumn("_open", F.max(near_midnight).over(Window.partitionBy("email", "day")))
    h = h.select("email", "session_start", "hit_ts", "page", "_open").checkpoint()

    parts = h.where("_open").withColumnRenamed("session_start", "_part")
    spans = parts.groupBy("email", "_part").agg(F.max("hit_ts").alias("_end"))
    joined = parts.join(session_starts(spans, "_part", "_end").drop("_end"), ["email", "_part"])
    return (
        h.where(~F.col("_open")).unionByName(joined.drop("_part"))
        .groupBy("email", "session_start")
        .agg(F.max("hit_ts").alias("session_end"), F.count("*").alias("hits"), F.count_distinct("page").alias("pages"))
    )


FUNNEL = {"landings": "landing", "carts": "add_to_cart", "checkouts": "checkout", "purchases": "purchase"}


def purchase_funnel(hits: DataFrame) -> DataFrame:
    """Per day of their start, all visits and those that get to a landing, cart, checkout and purchase in this order.

    Visits are those of ``visit_sessions``. A visit reaches a step with the earliest hit of
    that kind at or after the hit that reached the step before. These hits are found step by step, each with
    a partial aggregate over the visits still in the funnel, so the hits of a long visit are never ordered in one task.
    """
    seen = with_pieces(hits.where(F.col("email").isNotNull()).select("email", "hit_ts", F.lower(F.trim("event_type")).alias("kind")))
    pieces = seen.groupBy(*PIECE).agg(F.min("hit_ts").alias("_start"), F.max("hit_ts").alias("_end"))
    visits = session_starts(pieces, "_start", "_end").select(*PIECE, "session_start").checkpoint()
    steps = seen.where(F.col("kind").isin(*FUNNEL.values())).distinct().join(visits, list(PIECE)).select("email", "session_start", "kind", "hit_ts").checkpoint()
    reached = visits.select("email", "session_start").distinct()
    parts = [reached.select("session_start", F.lit("visits").alias("step"))]
    before = None
    for name, kind in FUNNEL.items():
        own = steps.where(F.col("kind") == kind)
        if before is not None:
            own = own.join(before, ["email", "session_start"]).where("hit_ts >= reached_at")
        before = own.groupBy("email", "session_start").agg(F.min("hit_ts").alias("reached_at")).checkpoint()
        parts.append(before.select("session_start", F.lit(name).alias("step")))
    counts = reduce(DataFrame.union, parts).groupBy(F.to_date("session_start").alias("day"))
    return counts.agg(*[F.count_if(F.col("step") == name).alias(name) for name in ("visits", *FUNNEL)])


def daily_unique_visitors(hits: DataFrame, lg_size: int = 16) -> DataFrame:
    """Exact distinct hits and approximately distinct addresses per day.

    Addresses are counted with HyperLogLog sketches of ``2 ** lg_size`` cells (a
    relative error of about 0.4%), merged from partial ones, so no day is gathered
    in one task.  A sketch lists its first values one by one, so small days
    are as good as exact.
    """
    # Hits are deduplicated first so both counts are plain aggregates: mixing a
    # DISTINCT aggregate with a sketch would give every (day, hit) group its own sketch.
    unique = distinct_hits(hits.select("hit_id", "email", "hit_ts"))
    visitors = F.hll_sketch_estimate(F.hll_sketch_agg("email", F.lit(lg_size)))
    return unique.groupBy(F.to_date("hit_ts").alias("day")).agg(F.count("*").alias("hits"), F.coalesce(visitors, F.lit(0)).alias("visitors"))


def late_arrivals(hits: DataFrame) -> DataFrame:
    """Per event day: hits, late (over an hour), early (before the event) and the worst delay."""
    h = distinct_hits(hits.select("hit_id", "hit_ts", "received_ts"))
    delay = seconds_between(F.col("hit_ts"), F.col("received_ts"))
    return h.groupBy(F.to_date("hit_ts").alias("day")).agg(
        F.count("*").alias("hits"),
        F.count_if(F.col("received_ts") > F.col("hit_ts") + F.expr("INTERVAL 1 HOUR")).alias("late"),
        F.count_if(F.col("received_ts") < F.col("hit_ts")).alias("early"),
        F.max(delay).alias("max_delay_seconds"),
    )


def late_hits_by_source(hits: DataFrame) -> DataFrame:
    """Per browser and platform: hits, late and early arrivals, and how far each tracker's clock is off.

    A hit received more than an hour after its event time is late; one
    received before its event time is early, which means the tracker's clock
    runs ahead.  ``max_ahead_seconds`` is the largest such lead (null when no
    hit is early) and ``early_share`` the fraction of early hits, so trackers
    with bad clocks sort to the top.  Missing browsers or platforms form their
    own group.  The groups are few, so the aggregate is combined on the map
    side and the shuffle carries one partial row per group and task.
    """
    h = distinct_hits(hits.select("hit_id", "hit_ts", "received_ts", "browser", "platform"))
    early = F.col("received_ts") < F.col("hit_ts")
    out = h.groupBy("browser", "platform").agg(
        F.count("*").alias("hits"),
        F.count_if(F.col("received_ts") > F.col("hit_ts") + F.expr("INTERVAL 1 HOUR")).alias("late"),
        F.count_if(early).alias("early"),
        F.max(F.when(early, seconds_between(F.col("received_ts"), F.col("hit_ts")))).alias("max_ahead_seconds"),
        F.max(seconds_between(F.col("hit_ts"), F.col("received_ts"))).alias("max_delay_seconds"),
    )
    return out.withColumn("early_share", F.col("early") / F.col("hits"))


def page_counts(hits: DataFrame) -> DataFrame:
    h = distinct_hits(hits.select("hit_id", "page")).where(F.col("page").isNotNull())
    return h.groupBy("page").agg(F.count("*").alias("hits"))


def reconcile(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Stored visitor counters next to counters derived from hits, per stored address."""
    d = derived.select(
        "email",
        F.col("vistas_totales").alias("derived_total"),
        F.col("vistas_anio_actual").alias("derived_year"),
        F.col("vistas_mes_actual").alias("derived_month"),
    )
    j = stored.join(d, "email", "left")
    return j.select(
        "email",
        F.col("vistas_totales").alias("stored_total"),
        F.coalesce("derived_total", F.lit(0)).cast("bigint").alias("derived_total"),
        F.col("vistas_anio_actual").alias("stored_year"),
        F.coalesce("derived_year", F.lit(0)).cast("bigint").alias("derived_year"),
        F.col("vistas_mes_actual").alias("stored_month"),
        F.coalesce("derived_month", F.lit(0)).cast("bigint").alias("derived_month"),
        (F.col("vistas_totales") - F.coalesce("derived_total", F.lit(0))).alias("total_gap"),
    )


def reconcile_engagement(stored: DataFrame, hits: DataFrame) -> DataFrame:
    """Stored opens and clicks next to the open and click hits the tracker logged, per stored address.

    Only open and click hits are kept, before the deduplication shuffle, and
    they are reduced to one row per address by a partial aggregate, so the
    join meets one row per address from the hit log.  Event types compare
    case-insensitively; addresses compare exactly, as the stored key does.
    """
    kind = F.lower(F.col("event_type"))
    h = distinct_hits(hits.select("hit_id", "email", "event_type").where(F.col("email").isNotNull() & kind.isin("open", "click")))
    per = h.groupBy("email").agg(
        F.count_if(F.lower(F.col("event_type")) == "open").alias("_opens"),
        F.count_if(F.lower(F.col("event_type")) == "click").alias("_clicks"),
    )
    opens = F.coalesce(F.col("_opens"), F.lit(0)).cast("bigint")
    clicks = F.coalesce(F.col("_clicks"), F.lit(0)).cast("bigint")
    return stored.select("email", "opens", "clicks").join(per, "email", "left").select(
        "email",
        F.col("opens").alias("stored_opens"),
        opens.alias("hit_opens"),
        F.col("clicks").alias("stored_clicks"),
        clicks.alias("hit_clicks"),
        (F.col("opens") - opens).alias("open_gap"),
        (F.col("clicks") - clicks).alias("click_gap"),
    )


def shared_ip_clusters(hits: DataFrame) -> DataFrame:
    """Connected components of addresses linked by a shared IP, labelled by their smallest address.

    Addresses and IPs are the nodes of one graph. A leading letter tells them
    apart and sorts addresses first, so a component's smallest node is an address.
    """
    seen = hits.where(F.col("email").isNotNull())
    edges = seen.where(F.col("ip").isNotNull()).select(F.concat(F.lit("a"), "email").alias("a"), F.concat(F.lit("i"), "ip").alias("b"))
    linked = connected_components(edges).where(F.col("node").startswith("a"))
    linked = linked.select(F.expr("substring(node, 2)").alias("email"), F.expr("substring(component, 2)").alias("cluster"))
    # One row a cluster, looked up while the addresses stream past: a cluster can hold most of them.
    sizes = linked.groupBy("cluster").agg(F.count("*").alias("size"))
    sizes = F.broadcast(sizes) if rows_at_most(sizes, DEFAULT_BROADCAST_ROWS) else sizes.hint("shuffle_hash")
    found = seen.select("email").distinct().join(linked.join(sizes, "cluster"), "email", "left")
    return found.select("email", F.coalesce("cluster", "email").alias("cluster"), F.coalesce("size", F.lit(1)).cast("long").alias("size"))
