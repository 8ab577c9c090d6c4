"""Every corpus operator on tables of a few rows, on null texts only, and with more partitions than rows."""

import os

import pytest

import corpus_pipeline
from tidemark.llm import jobs
from tidemark.session import new_run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
OPERATORS = [
    "quality_verdicts", "bpe_digests", "packed_sequences", "document_languages", "model_scores", "near_duplicate_groups",
    "token_files", "exact_duplicate_groups", "repeated_passages", "line_token_counts", "document_shards",
]
TABLES = {
    "one": ["a few words"],
    "null": [None],
    "nulls": [None] * 3,
    "two": ["same text here", "same text here"],
    "seven": ["one two three four", "", None, "x", "one two three four five", "\n \n", "Ünïcode and words " * 30],
}


@pytest.fixture()
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("name", TABLES)
def test_every_operator_keeps_its_rows(spark, no_coalescing, name):
    root, rows = new_run_dir(spark, "small"), [(i, t, "en", "host", 1) for i, t in enumerate(TABLES[name])]
    spark.createDataFrame(rows, DOCUMENTS).repartition(9).write.parquet(os.path.join(root, "documents.parquet"))
    for operator in OPERATORS:
        found = {r["doc_id"] for r in getattr(jobs, operator)(spark, root).collect()}
        assert found == set(range(len(rows))), operator


def test_near_duplicates_over_many_partitions(spark, no_coalescing):
    from tidemark.llm.simhash import near_duplicates

    rows = [(i, f"text number {i % 150} of a table over many partitions") for i in range(200)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(40)).collect()
    assert all(r["component_id"] <= r["doc_id"] % 150 for r in got) and len(got) == 200


@pytest.mark.parametrize("n", [0, 1, 30])
def test_stages_give_back_all_columns(spark, n):
    """Made-up columns with names that the stages might use themselves."""
    extra = "_id long, _content string, _text string, n_words string, n_removed long, content string, kept boolean"
    words = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, words(i), "en", "host", 7, -i, "c", f"t{i}", "many", 3, None, True) for i in range(n)]
    docs = spark.createDataFrame(rows, f"{DOCUMENTS}, {extra}")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert sorted(map(tuple, docs.collect())) == rows
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == n
