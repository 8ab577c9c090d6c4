"""Column projection, renaming and casting steps of a load.

These are the small shaping steps between reading a feed and merging it:
map and cast columns to the stored types, keep the stored side's columns
apart before a join, fill counters and sort for hand-over.  All are single projections that Catalyst folds into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Project, rename and cast: ``(source, target, type)`` per output column.

    Unmapped columns are dropped and failed casts give null.  A source column
    that does not exist is an error rather than a silent null, so a misspelt
    mapping cannot lose a column on every write.
    """
    missing = [src for src, _, _ in mappings if src not in df.columns]
    if missing:
        raise ValueError(f"mapping names columns the frame lacks: {missing}")
    return df.select(*[F.col(src).try_cast(typ).alias(dst) for src, dst, typ in mappings])


def suffix_columns(df: DataFrame, suffix: str = "_db", keep: Iterable[str] = ()) -> DataFrame:
    """Rename every column (except ``keep``) with a suffix, so a join has no clashing names."""
    keep = set(keep)
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns if c not in keep})


def fill_counters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null counters become 0."""
    return df.fillna(0, subset=list(columns))


def sort_by_key(df: DataFrame, key: str = "email", descending: bool = True) -> DataFrame:
    """Hand-over order by key (a range-partitioned global sort)."""
    return df.orderBy(F.col(key).desc() if descending else F.col(key).asc())
