import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.language import Network, identify_languages


def test_gradients_equal_finite_differences():
    network = Network(["a", "b", "c"], units=3)
    for w in network.weights():
        w += np.random.default_rng(3).normal(0, 0.2, w.shape).astype(np.float32)
    rng = np.random.default_rng(4)
    steps, labels = rng.integers(0, 256, (7, 5)).astype(np.uint8), rng.integers(0, 3, 5)
    _, gradients = network.loss_and_gradients(steps, labels)
    for weight, gradient in zip(network.weights(), gradients, strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = weight[at], []
        for change in (0.01, -0.01):
            weight[at] = kept + change
            losses.append(network.loss_and_gradients(steps, labels)[0])
        weight[at] = kept
        assert abs((losses[0] - losses[1]) / 0.02 - gradient[at]) < 0.05 * abs(gradient[at]) + 1e-4


def test_held_out_documents_are_recognised(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    out = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(out) == docs.count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in out)
    held_out = [r for r in out if r["held_out"]]
    assert sum(r["lang_pred"] == r["lang"] for r in held_out) > 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in out)


def test_odd_documents(docs, corpus):
    rows = identify_languages(docs.withColumn("lang", F.lit("en"))).collect()
    assert len(rows) == len(corpus)
    assert {r["lang_pred"] for r in rows} == {"en", "und"}
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect())


def test_empty_table(no_docs):
    assert identify_languages(no_docs).collect() == []
