"""Erase one person from all tables, however their address was written."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.contracts import CONTRACTS
from tidemark.operators.quarantine import parse_error_log
from tidemark.sources.landed import parse_landed

GONE = "_gone"


def names_address(text: Column | str, address: str) -> Column:
    """Whether a text is the address, ignoring surrounding spaces and case."""
    return F.coalesce(F.lower(F.trim(text)) == F.lower(F.trim(F.lit(address))), F.lit(False))


def _mentions(text: str, address: str) -> Column:
    return F.coalesce(F.contains(F.lower(text), F.lower(F.trim(F.lit(address)))), F.lit(False))


def marked_lines(lines: DataFrame, files: DataFrame, address: str) -> DataFrame:
    """Landed lines, marked if their address field names the address or, where a line can't be split, if it occurs anywhere."""
    named = names_address("email", address) | ((F.col("status") == "corrupt") & _mentions("text", address))
    parsed = [parse_landed(lines, files, contract, with_text=True).where(named).select("file_name", "line_no") for contract in CONTRACTS.values()]
    found = reduce(DataFrame.union, parsed).distinct().withColumn(GONE, F.lit(True))
    return lines.join(found, ["file_name", "line_no"], "left").withColumn(GONE, F.coalesce(GONE, F.lit(False))).select(*lines.columns, GONE)


def marked_errors(error_log: DataFrame, address: str) -> DataFrame:
    """Error documents, marked if their address is the given one or, where a document can't be read, if it occurs anywhere."""
    named = names_address("email", address) | ((F.col("shape") == "invalid") & _mentions("malformacion", address))
    return parse_error_log(error_log).select("id", "malformacion", named.alias(GONE))


def erase_address(tables: dict[str, DataFrame], files: DataFrame, address: str, out: str) -> DataFrame:
    """Write ``tables`` without the rows of one person to ``<out>/<name>.parquet``; ``table_name, rows_before, rows_erased``.

    ``landed_lines`` and ``error_log`` hold addresses inside text, the other tables in ``email``. All other
    rows keep their values. Rows are counted while they are written, so each table is passed over once. Erasing
    the same address from the result erases nothing.
    """
    special = {"landed_lines": lambda rows: marked_lines(rows, files, address), "error_log": lambda rows: marked_errors(rows, address)}
    counts = []
    for name, rows in tables.items():
        marked = special[name](rows) if name in special else rows.withColumn(GONE, names_address("email", address))
        seen = Observation()
        watched = marked.observe(seen, F.count("*").alias("rows_before"), F.count_if(GONE).alias("rows_erased"))
        watched.where(~F.col(GONE)).drop(GONE).write.parquet(os.path.join(out, f"{name}.parquet"))
        counts.append((name, seen.get.get("rows_before", 0), seen.get.get("rows_erased", 0)))
    return files.sparkSession.createDataFrame(counts, "table_name string, rows_before long, rows_erased long")
