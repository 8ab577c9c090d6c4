"""One row per key, chosen without gathering a key's rows in one task.

A feed can hold one address in a large share of its rows (a shared
mailbox).  Ranking rows with a window partitioned by the key would send all
of that address's rows to a single task.  Instead the winner of each key is
found with a partial (map-side) ``max`` over a struct of the precedence
columns, and joined back by the row's own identity, whose values spread
evenly.  Identical copies of a row are numbered on that same identity, so
the join and the numbering share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_kept(
    df: DataFrame,
    key: str,
    precedence: Sequence[Column],
    eligible: Column | None = None,
    row_id: Sequence[str] = ("source_file", "line_no"),
    collation: str | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``occurrence`` (copy number within ``row_id``) and ``kept`` (one true per key).

    Keys compare exactly, or under ``collation`` (for example
    ``UNICODE_CI_AI``, ignoring case and accents) when given.  Only
    ``eligible`` rows (all when None) compete.  ``precedence`` lists
    columns compared in order, greatest wins; it must end with the ``row_id``
    columns so that ties are broken.  Rows equal in ``row_id`` must be
    identical copies; exactly one copy of the winner is kept.  Rows with a
    null key are never kept.  With ``per``, each combination of these columns has its own winners.
    """
    eligible = F.lit(True) if eligible is None else eligible
    names = [f"p{i}" for i in range(len(precedence))]
    competes = F.coalesce(eligible, F.lit(False)) & F.col(key).isNotNull()
    # Ineligible rows contribute null, which max ignores; filtering them out
    # instead would let the optimizer copy the whole validation expression
    # into a pushed-down filter.
    best = F.max(F.when(competes, F.struct(*[p.alias(n) for p, n in zip(precedence, names)]))).alias("best")
    id_fields = names[len(names) - len(row_id) :]
    group_key = F.collate(F.col(key), collation) if collation else F.col(key)
    winners = (
        df.groupBy(group_key.alias("_key"), *per)
        .agg(best)
        .where(F.col("best").isNotNull())
        .select(*[F.col(f"best.{n}").alias(c) for n, c in zip(id_fields, row_id)], F.lit(True).alias("_winner"))
    )
    copies = Window.partitionBy(*row_id).orderBy(*row_id)
    return (
        df.join(winners, list(row_id), "left")
        .withColumn("occurrence", F.row_number().over(copies))
        .withColumn(
            "kept",
            F.coalesce(eligible, F.lit(False)) & F.coalesce(F.col("_winner"), F.lit(False)) & (F.col("occurrence") == 1),
        )
        .drop("_winner")
    )


def best_rows(
    df: DataFrame,
    key: str,
    precedence: Sequence[Column],
    columns: Sequence[Column],
    eligible: Column | None = None,
    collation: str | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """The winning row of each key, built from ``columns``, in one partial aggregate.

    For callers that need only the kept rows (not the losers): the winner's
    values ride along in the ``max`` struct, so there is no join back and no
    second pass over the rows.  Precedence and eligibility are those of
    ``mark_kept``.  With ``per``, each combination of these columns has its own winners.
    """
    eligible = F.lit(True) if eligible is None else eligible
    competes = F.coalesce(eligible, F.lit(False)) & F.col(key).isNotNull()
    names = [f"p{i}" for i in range(len(precedence))]
    row = F.struct(*columns).alias("row")
    best = F.max(F.when(competes, F.struct(*[p.alias(n) for p, n in zip(precedence, names)], row))).alias("best")
    if collation:
        grouped = df.groupBy(F.collate(F.col(key), collation).alias("_key")).agg(best)
        return grouped.where(F.col("best").isNotNull()).select("best.row.*")
    # Grouped by the key itself, the result stays hash-partitioned on it, so a
    # following join on the key needs no second shuffle of this side.
    grouped = df.groupBy(key, *per).agg(best).where(F.col("best").isNotNull())
    names = df.select(*columns).columns
    return grouped.select(*[F.col(n) if n in (key, *per) else F.col(f"best.row.{n}").alias(n) for n in names])
