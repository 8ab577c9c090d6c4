"""Prepare a corpus for training: drop poor documents and duplicates, cut repeated passages, pack the rest.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.jobs import WORD_VOCABULARY, vocabulary_path
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import judge_documents
from tidemark.llm.rows import keep_one_each, keep_rows
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules and their host's verdict keep."""
    return keep_rows(docs, judge_documents(docs).where("kept"))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with equal text."""
    return keep_one_each(docs, exact_duplicates(docs).checkpoint())


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return keep_one_each(docs, near_duplicates(docs).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).checkpoint())


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier one has; those left without words go."""
    own = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    cut = remove_repeated_passages(own, one_space=False).where("n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars")).alias("n_chars")
    changed = {"text": F.col("text"), "n_chars": n_chars}
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences: where each piece of each document lies."""
    return pack_documents(docs, vocabulary_path(WORD_VOCABULARY))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; each result stays in a new folder under the shared one."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
