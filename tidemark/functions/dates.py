"""Date text rules: ``dd/MM/yyyy HH:mm`` without a zone.

Feed dates are text.  A value is valid when the whole text is a day of one
or two ASCII digits (or a space and a digit 1-9), '/', a month of one or two
digits, '/', a four-digit year, white space, an hour of one or two digits,
':' and a minute of one or two digits, and the numbers form a real
proleptic-Gregorian date-time (years 1-9999).  Valid text is rewritten
zero-padded; anything else becomes the sentinel.

Valid text becomes a ``timestamp_ntz`` and is written back from it. No
step parses through the session time zone, so results are the same under
any ``spark.sql.session.timeZone``. The expressions are kept short on purpose:
a table has several date columns, and Java leaves the code of a long projection uncompiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import SENTINEL

DATE_PATTERN = r"^(?: (?=[1-9]/))?([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})[ \t\n\x0B\f\r]+([0-9]{1,2}):([0-9]{1,2})\z"
SENTINEL_TIME = "1000-01-01 00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_value(c: Column | str) -> Column:
    """``timestamp_ntz`` of a valid date text (the sentinel included), else null."""
    c = _col(c)
    # Only text of the date shape is rewritten; the cast then checks the calendar.
    return F.when(c.rlike(DATE_PATTERN), F.regexp_replace(c, DATE_PATTERN, "$3-$2-$1 $4:$5").try_cast("timestamp_ntz"))


def normalize_value(value: Column) -> Column:
    """Zero-padded text of a date value, the sentinel for null."""
    iso = value.cast("string")  # yyyy-MM-dd HH:mm:ss
    day, month, year, time = (F.substring(iso, at, n) for at, n in ((9, 2), (6, 2), (1, 4), (11, 6)))
    return F.coalesce(F.concat(day, F.lit("/"), month, F.lit("/"), year, time), F.lit(SENTINEL))


def coerce_value(value: Column) -> Column:
    """The date value, null for the sentinel date-time."""
    return F.when(value != F.lit(SENTINEL_TIME).cast("timestamp_ntz"), value)


def normalize_date(c: Column | str) -> Column:
    """Zero-padded ``dd/MM/yyyy HH:mm``, or the sentinel for null or invalid text."""
    return normalize_value(date_value(c))


def coerce_date(c: Column | str) -> Column:
    """Minute-precision ``timestamp_ntz`` of a valid date text; null when invalid or the sentinel."""
    return coerce_value(date_value(c))


def with_date_values(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Add one date value per entry, so later expressions parse each text only once.

    The optimizer keeps a projection of a non-trivial expression that is used
    several times apart from its consumers, so the regular expression runs
    once per cell instead of once per reference.
    """
    return df.withColumns({name: date_value(src) for name, src in columns.items()})


def date_sort_key(normalized: Column | str) -> Column:
    """Orderable key of a normalised date where the sentinel sorts before every date.

    Built from the fixed-width text, so it is a plain string comparison:
    ``'1'`` plus yyyyMMddHHmm for real dates, ``'0'`` for the sentinel.
    """
    n = _col(normalized)
    digits = F.concat(
        F.substring(n, 7, 4), F.substring(n, 4, 2), F.substring(n, 1, 2), F.substring(n, 12, 2), F.substring(n, 15, 2)
    )
    return F.when(n == F.lit(SENTINEL), F.lit("0")).otherwise(F.concat(F.lit("1"), digits))
