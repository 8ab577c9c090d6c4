"""Address rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's address pattern, tested from the first character only:
# one or more non-@ characters, '@', one or more non-@ characters, a dot,
# then one or more non-@ characters; anything may follow.
ADDRESS_PATTERN = r"^[^@]+@[^@]+\.[^@]+"


def is_valid_address(c: Column | str) -> Column:
    """True when the text starts with a well-formed address; null is invalid.

    Nothing is trimmed or case-folded.  ``[^@]`` matches every other
    character, line breaks and any Unicode character included.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(ADDRESS_PATTERN), F.lit(False))


def address_domain(c: Column | str) -> Column:
    """Lower-cased text after the last '@', null when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.contains("@"), F.lower(F.substring_index(c, "@", -1)))


def fold_address(c: Column | str) -> Column:
    """Address with surrounding white space removed and lower-cased (accents kept)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))
