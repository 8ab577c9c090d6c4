"""Credit purchases to the mail campaign whose click came last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import coerce_date

LIMIT_HOURS = 168


def folded(c: str) -> Column:
    """Text without surrounding spaces, in lower case."""
    return F.lower(F.trim(c))


def campaign_clicks(mail_feed: DataFrame) -> DataFrame:
    """``email``, ``minute`` and ``campaign`` of every different click; feed dates have no seconds."""
    clicks = mail_feed.select(folded("email").alias("email"), coerce_date("fecha_click").alias("minute"), F.upper(F.trim("jyv")).alias("campaign"))
    return clicks.where("email != '' and minute is not null").distinct()


def purchases(hits: DataFrame) -> DataFrame:
    """``email``, ``hit_id`` and ``hit_ts`` of every purchase, each hit once."""
    bought = hits.where(folded("event_type") == "purchase").select(folded("email").alias("email"), "hit_id", "hit_ts")
    return bought.where("email != ''").distinct()


def last_clicks(clicks: DataFrame, bought: DataFrame, hours: int = LIMIT_HOURS) -> DataFrame:
    """Purchases per ``email`` and ``campaign`` of the latest click at or before them, at most ``hours`` earlier.

    An as-of join without a task for each address: events are first added up per
    address and minute, then ordered only within slices of one address and day. What a
    slice needs from before is its address's last click on an earlier day, which is
    carried over one row per address and day. A slice so holds at most a row for each minute and
    kind of event, however busy the address. Of clicks in one minute the smallest campaign counts, null last.
    """
    minute = F.make_timestamp_ntz(*[part("hit_ts") for part in (F.year, F.month, F.dayofmonth, F.hour, F.minute)], F.lit(0))
    # Purchases within a minute see the same clicks; only the limit tells those on the full minute from later ones.
    bought = bought.select("email", minute.alias("minute"), (F.col("hit_ts") > minute).alias("late"))
    bought = bought.groupBy("email", "minute", "late").agg(F.count("*").alias("purchases"))
    clicks = clicks.groupBy("email", "minute").agg(F.min("campaign").alias("campaign"))
    click = F.struct("minute", "campaign")
    events = clicks.select("email", "minute", F.lit(None).cast("boolean").alias("late"), F.lit(0).cast("long").alias("purchases"), click.alias("click"))
    events = events.union(bought.select("*", F.lit(None).cast("struct<minute: timestamp_ntz, campaign: string>")))
    events = events.withColumn("day", F.to_date("minute"))
    within = Window.partitionBy("email", "day").orderBy("minute", F.col("late").asc_nulls_first())
    seen = events.withColumn("own", F.last("click", ignorenulls=True).over(within)).checkpoint()
    days = seen.groupBy("email", "day").agg(F.max("click").alias("latest"))
    before = Window.partitionBy("email").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("email", "day", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    found = seen.where("purchases > 0").join(carried, ["email", "day"]).withColumn("click", F.coalesce("own", "carried"))
    earliest = F.col("minute") - F.expr(f"INTERVAL {hours} HOURS")
    in_time = F.when(F.col("late"), F.col("click.minute") > earliest).otherwise(F.col("click.minute") >= earliest)
    return found.where(in_time).groupBy("email", "click.campaign").agg(F.sum("purchases").alias("purchases"))


def campaign_attribution(mail_feed: DataFrame, hits: DataFrame) -> DataFrame:
    """Per campaign: distinct clickers, credited purchases and distinct buyers.

    Addresses, event types and campaign codes compare without case and
    surrounding spaces. Clicks count even if the load rejects their row. A campaign
    without purchases has zeros; purchases without a click in time appear nowhere.
    """
    clicks = campaign_clicks(mail_feed).checkpoint()
    clickers = clicks.select("campaign", "email").distinct().select("campaign", F.lit(1).alias("clickers"), F.lit(0).alias("purchases"), F.lit(0).alias("buyers"))
    credited = last_clicks(clicks, purchases(hits)).select("campaign", F.lit(0), "purchases", F.lit(1))
    counts = clickers.union(credited).groupBy("campaign")
    return counts.agg(*[F.sum(c).cast("long").alias(c) for c in ("clickers", "purchases", "buyers")])
