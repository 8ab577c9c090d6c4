"""Reports over the stored engagement (statistics) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.contracts import SENTINEL
from tidemark.functions import address_domain, list_items
from tidemark.functions.times import minutes_between


def _happened(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(SENTINEL))


def _unsubscribed():
    return F.upper(F.trim(F.col("baja"))) == F.lit("SI")


def campaign_engagement(table: DataFrame) -> DataFrame:
    """Recipients, openers, clickers, summed opens and clicks, unsubscribes and open rate per campaign."""
    return table.groupBy("jyv").agg(
        F.count("*").alias("recipients"),
        F.count_if(_happened("fecha_open")).alias("opened"),
        F.count_if(_happened("fecha_click")).alias("clicked"),
        F.coalesce(F.sum("opens"), F.lit(0)).cast("bigint").alias("opens"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.count_if(_unsubscribed()).alias("unsubscribed"),
        (F.count_if(_happened("fecha_open")) / F.count("*")).alias("open_rate"),
    )


def engagement_by_domain(table: DataFrame) -> DataFrame:
    """Recipients, openers and clickers per lower-cased address domain."""
    return table.groupBy(address_domain("email").alias("domain")).agg(
        F.count("*").alias("recipients"),
        F.count_if(_happened("fecha_open")).alias("opened"),
        F.count_if(_happened("fecha_click")).alias("clicked"),
    )


def ranked(counts: DataFrame, value: str, count: str, n: int) -> DataFrame:
    """Top ``n`` by count descending, ties by value ascending, with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of at most ``n`` rows per partition, so no full sort runs.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(value).asc()).limit(n)
    w = Window.orderBy(F.col(count).desc(), F.col(value).asc())
    return top.select(F.row_number().over(w).alias("rank"), value, count)


def top_clicked_links(table: DataFrame, n: int = 20) -> DataFrame:
    """Links named by the most rows (once per row)."""
    links = table.select(F.explode(list_items("links")).alias("link"))
    return ranked(links.groupBy("link").agg(F.count("*").alias("rows")), "link", "rows", n)


def client_software_share(table: DataFrame) -> DataFrame:
    """Rows naming each browser and platform, and their share of rows with the field set."""
    kinds = F.array(
        F.struct(F.lit("browser").alias("kind"), F.col("navegadores").alias("value")),
        F.struct(F.lit("platform").alias("kind"), F.col("plataformas").alias("value")),
    )
    cells = table.select(F.explode(kinds).alias("c")).select("c.kind", "c.value").where(F.col("value").isNotNull())
    names = cells.select("kind", F.explode(list_items("value")).alias("name"))
    counts = names.groupBy("kind", "name").agg(F.count("*").alias("rows"))
    # Two rows, one per kind: joined by kind as a broadcast.
    totals = cells.groupBy("kind").agg(F.count("*").alias("total"))
    return counts.join(F.broadcast(totals), "kind").select(
        "kind", "name", "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def unsubscribe_list(stored: DataFrame, feed_valid: DataFrame) -> DataFrame:
    """Addresses with an unsubscribing stored row or valid feed row."""
    s = stored.where(_unsubscribed()).select("email", F.lit(True).alias("is_store"))
    f = feed_valid.where(_unsubscribed()).select("email", F.lit(False).alias("is_store"))
    return s.unionByName(f).groupBy("email").agg(
        F.max("is_store").alias("in_store"), F.count_if(~F.col("is_store")).alias("feed_rows")
    )


def hard_bounce_list(feed: DataFrame) -> DataFrame:
    """Addresses the raw feed marked ``HARD``: rows and the latest file naming them."""
    hard = feed.where((F.upper(F.trim(F.col("badmail"))) == F.lit("HARD")) & F.col("email").isNotNull())
    return hard.groupBy("email").agg(F.count("*").alias("rows"), F.max("source_file").alias("last_file"))


def open_delay_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of send-to-open minutes per campaign.

    ``rows`` carries ``jyv``, ``sent``, ``opened`` and ``use`` (whether the row
    counts).  Unused rows yield a null delay instead of being filtered, so
    the optimizer never copies the validation expression into a filter.
    ``percentile_approx`` with ``accuracy`` 10,000 has a rank error of at most
    1/10,000 of the rows and merges partial sketches, so one large campaign
    never needs its delays in one place.
    """
    counts = F.coalesce(F.col("use"), F.lit(False)) & F.col("sent").isNotNull() & F.col("opened").isNotNull()
    counts = counts & (F.col("opened") >= F.col("sent"))
    delay = F.when(counts, minutes_between(F.col("sent"), F.col("opened")))
    return (
        rows.groupBy("jyv")
        .agg(
            F.count(delay).alias("rows"),
            F.percentile_approx(delay, 0.5, accuracy).cast("double").alias("p50"),
            F.percentile_approx(delay, 0.9, accuracy).cast("double").alias("p90"),
        )
        .where(F.col("rows") > 0)
    )


def skipped_changes(kept: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Kept rows of stored keys whose values differ from the store, with the changed column names."""
    k, s = kept.alias("k"), stored.alias("s")
    diffs = [F.when(~F.col(f"k.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in sorted(columns)]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (
        k.join(s, F.col("k.email") == F.col("s.email"), "inner")
        .select(F.col("k.email").alias("email"), changed.alias("changed"))
        .where(F.size("changed") > 0)
    )
