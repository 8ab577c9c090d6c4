"""Reading feed files from storage, and the shaping steps of a load."""

import os

import pytest
from pyspark.sql import functions as F
from tidemark.operators.mapping import apply_mapping, fill_counters, sort_by_key, suffix_columns


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_mapping_steps(spark):
    df = spark.createDataFrame([("a", "1", None), ("b", "x", 2)], "email string, n string, m long")
    mapped = apply_mapping(df, [("email", "email", "string"), ("n", "count", "bigint")])
    assert [tuple(r) for r in mapped.collect()] == [("a", 1), ("b", None)]
    with pytest.raises(ValueError):
        apply_mapping(df, [("emial", "email", "string")])
    assert suffix_columns(df, keep=["email"]).columns == ["email", "n_db", "m_db"]
    assert [r["m"] for r in fill_counters(df, ["m"]).collect()] == [0, 2]
    assert [r["email"] for r in sort_by_key(df).collect()] == ["b", "a"]
