"""Counter text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, with leading and trailing spaces allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_counter(c: Column | str) -> Column:
    """The signed 64-bit integer the text writes, else null (overflow included)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("bigint"))


def counter_or_zero(c: Column | str) -> Column:
    """Visitor counter: the parsed integer, or 0 for anything unparsable or null."""
    return F.coalesce(parse_counter(c), F.lit(0).cast("bigint"))


def counter_ok(c: Column | str) -> Column:
    """Engagement counter fits the stored ``bigint``: blank, null or an integer."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit("")) | parse_counter(c).isNotNull()
