"""Comma-separated list fields (links, IPs, browsers, platforms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_items(c: Column | str) -> Column:
    """Distinct, space-trimmed, non-empty pieces of a comma-separated text (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.transform(F.split(c, ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))
