"""Column-level rules shared by every job: addresses, dates, counters, lists.

Each helper takes and returns a ``Column`` built only from Spark's built-in
functions, so the rules run inside whole-stage code generation on the
executors and never call back into Python.
"""

from tidemark.functions.address import address_domain, fold_address, is_valid_address
from tidemark.functions.counters import counter_or_zero, parse_counter, counter_ok
from tidemark.functions.dates import (
    coerce_date,
    coerce_value,
    date_value,
    date_sort_key,
    normalize_date,
    normalize_value,
    with_date_values,
)
from tidemark.functions.lists import list_items

__all__ = [
    "address_domain",
    "coerce_date",
    "coerce_value",
    "date_value",
    "normalize_value",
    "with_date_values",
    "counter_ok",
    "counter_or_zero",
    "date_sort_key",
    "fold_address",
    "is_valid_address",
    "list_items",
    "normalize_date",
    "parse_counter",
]
