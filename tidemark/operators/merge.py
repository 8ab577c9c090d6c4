"""Merges of a deduplicated batch into a keyed stored table.

All merges take ``kept`` (one row per key, stored shape) and ``stored`` (the
table before the batch, one row per key) and return the next table or the
changed rows.  Keys are unique on both sides, so no join here is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import VISITOR


def _key(side: str, key: str, collation: str | None) -> Column:
    c = F.col(f"{side}.{key}")
    return F.collate(c, collation) if collation else c


def _sides(kept: DataFrame, stored: DataFrame, key: str, how: str, collation: str | None = None) -> DataFrame:
    """Join batch (k) and stored (s) rows on the key, exactly or under a collation."""
    return kept.alias("k").join(stored.alias("s"), _key("k", key, collation) == _key("s", key, collation), how)


LARGEST = (1 << 63) - 1


def more(counter: Column, loads: Column) -> Column:
    """The counter plus 1 for each load; it stays at the largest value once there."""
    return F.coalesce(F.try_add(counter, loads), F.when(counter.isNotNull(), F.lit(LARGEST)))


def _visitor_values(merge: str, loads: Column) -> dict[str, Column]:
    """Column values of a visitor row given the joined kept (k) and stored (s) sides."""
    k_missing = F.col("k.email").isNull()
    s_missing = F.col("s.email").isNull()
    first, last = VISITOR.date_columns
    # A matched key keeps its stored text (they differ only under a collation).
    out: dict[str, Column] = {"email": F.coalesce(F.col("s.email"), F.col("k.email"))}
    if merge == "design":
        # Matched: first visit stays stored, last visit from the batch, stored counters + 1 for each load.
        out[first] = F.when(k_missing | ~s_missing, F.col(f"s.{first}")).otherwise(F.col(f"k.{first}"))
        out[last] = F.when(k_missing, F.col(f"s.{last}")).otherwise(F.col(f"k.{last}"))
        for c in VISITOR.counter_columns:
            out[c] = (
                F.when(k_missing, F.col(f"s.{c}"))
                .when(s_missing, F.col(f"k.{c}"))
                .otherwise(more(F.col(f"s.{c}"), loads))
            )
    elif merge == "script":
        # Matched: first visit from the batch, last visit stays stored, batch counters + 1.
        out[first] = F.when(k_missing, F.col(f"s.{first}")).otherwise(F.col(f"k.{first}"))
        out[last] = F.when(k_missing | ~s_missing, F.col(f"s.{last}")).otherwise(F.col(f"k.{last}"))
        for c in VISITOR.counter_columns:
            out[c] = (
                F.when(k_missing, F.col(f"s.{c}"))
                .when(s_missing, F.col(f"k.{c}"))
                .otherwise(more(F.col(f"k.{c}"), loads))
            )
    else:
        raise ValueError(f"unknown merge {merge!r}; use 'design' or 'script'")
    return out


def upsert_visitors(
    kept: DataFrame, stored: DataFrame, merge: str = "design", small_batch: bool = False, collation: str | None = None
) -> DataFrame:
    """The next visitor table: untouched stored rows, merged matches and inserted new keys.

    By default one full outer join (both sides shuffled on the key).  With
    ``small_batch`` - for callers that have counted the batch against a
    broadcast bound - the batch is broadcast instead and the stored table is
    never shuffled: stored rows split into untouched (anti join) and matched
    (inner join) on executors that already hold them, and only the batch's
    new keys are added.  Keys compare exactly unless a ``collation`` is given.
    """
    values = _visitor_values(merge, F.lit(1))
    if not small_batch:
        return _sides(kept, stored, "email", "full_outer", collation).select(*[v.alias(n) for n, v in values.items()])
    batch_keys = F.broadcast(kept.select(F.col("email").alias("_bk")))
    untouched = stored.join(batch_keys, _eq(F.col("email"), F.col("_bk"), collation), "left_anti")
    matched = F.broadcast(kept).alias("k").join(stored.alias("s"), _key("k", "email", collation) == _key("s", "email", collation))
    matched = matched.select(*[v.alias(n) for n, v in values.items()])
    # Stored keys that occur in the batch (at most the batch's size), found without shuffling the store.
    seen = stored.select(F.col("email").alias("_sk")).join(batch_keys, _eq(F.col("_sk"), F.col("_bk"), collation), "left_semi")
    inserted = kept.join(seen, _eq(F.col("email"), F.col("_sk"), collation), "left_anti")
    return untouched.unionByName(matched).unionByName(inserted.select(*stored.columns))


def _eq(a: Column, b: Column, collation: str | None) -> Column:
    return (F.collate(a, collation) == F.collate(b, collation)) if collation else (a == b)


def stored_keys_in(stored: DataFrame, kept: DataFrame, key: str = "email", small_batch: bool = False) -> DataFrame:
    """Stored keys that occur in the batch (at most the batch's size)."""
    keys = kept.select(key)
    return stored.select(key).join(F.broadcast(keys) if small_batch else keys, key, "left_semi")


def visitor_changes(
    kept: DataFrame, stored: DataFrame, merge: str = "design", collation: str | None = None, small_batch: bool = False
) -> DataFrame:
    """Only the rows an upsert must apply, with ``change`` = 'insert' or 'update'.

    With ``small_batch`` the stored rows are first cut down to those in the
    (broadcast) batch, so the stored table is scanned but not shuffled.
    A batch that stands for several loads says in ``loads`` for how many; the column is returned too.
    """
    if small_batch:
        batch_keys = F.broadcast(kept.select(F.col("email").alias("_bk")))
        stored = stored.join(batch_keys, _eq(F.col("email"), F.col("_bk"), collation), "left_semi")
    loads = [F.col("k.loads")] if "loads" in kept.columns else []
    values = _visitor_values(merge, *(loads or [F.lit(1)]))
    change = F.when(F.col("s.email").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return _sides(kept, stored, "email", "left", collation).select(*[v.alias(n) for n, v in values.items()], change.alias("change"), *loads)


def new_records(kept: DataFrame, stored: DataFrame, key: str = "email", small_batch: bool = False) -> DataFrame:
    """Batch rows whose key is not stored yet; a stored key is never updated.

    With ``small_batch`` the stored keys are first cut down to those in the
    (broadcast) batch, so the stored table is scanned but not shuffled.
    """
    if small_batch:
        return kept.join(stored_keys_in(stored, kept, key, small_batch=True), key, "left_anti")
    return kept.join(stored.select(key), key, "left_anti")


def insert_only(kept: DataFrame, stored: DataFrame, key: str = "email") -> DataFrame:
    """The next table of an insert-only load: the stored rows plus unseen keys."""
    cols = stored.columns
    return stored.unionByName(new_records(kept, stored, key).select(*cols))
