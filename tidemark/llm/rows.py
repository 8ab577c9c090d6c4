"""Carry decisions about documents back to their full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_key(text: str | Column, *others: str | Column) -> Column:
    """A 64-bit hash of a row's text and further columns, to tell apart rows that share a ``doc_id``."""
    return F.xxhash64(text, *others)


def free_name(rows: DataFrame) -> str:
    """A column name that ``rows`` doesn't have."""
    return "_" * (1 + max(map(len, rows.columns)))


def keep_rows(docs: DataFrame, decisions: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` (null included) and text appear in ``decisions`` (``doc_id``, ``content``)."""
    own_id, own_content = free_name(docs) + "id", free_name(docs) + "content"
    chosen = decisions.select(F.col("doc_id").alias(own_id), F.col("content").alias(own_content))
    return docs.join(chosen, F.col(doc_id).eqNullSafe(F.col(own_id)) & (content_key(text) == F.col(own_content)), "left_semi")


def keep_one_each(docs: DataFrame, decisions: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` that are ``kept``; one stays of rows alike in ``doc_id`` and text.

    ``decisions`` has a row (``doc_id``, ``content``, ``kept``) for each of
    ``docs``. Only if any are alike is the more costly way taken.
    """
    kept = keep_rows(docs, decisions.where("kept"), doc_id, text)
    if decisions.groupBy("doc_id", "content").count().where("count > 1").isEmpty():
        return kept
    content = free_name(docs)
    return kept.withColumn(content, content_key(text)).dropDuplicates([doc_id, content]).drop(content)
