import re

import corpus_pipeline
from tidemark.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_clean_a_small_corpus(spark):
    """Made-up documents: clean ones, copies, near copies, a shared passage and junk."""
    text = lambda i, n=80: " ".join(f"w{i}x{k}" for k in range(n))
    passage = " ".join(f"shared{k}" for k in range(60))
    texts = {i: text(i) for i in range(20)}
    texts |= {20: text(0).upper(), 21: text(1), 22: "too short", 23: "", 24: None, 25: "spam spam spam spam spam " * 20}
    texts |= {30: f"{text(30)}\n{passage}\n", 31: f"{text(31)} {passage}  {text(32)}"}
    texts |= {40: text(40, 400), 41: text(40, 399) + " other"}
    root = new_run_dir(spark, "tables")
    spark.createDataFrame([(i, t, "en", f"host{i % 3}", 0) for i, t in texts.items()], COLUMNS).write.parquet(f"{root}/documents.parquet")
    docs, results = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root).checkpoint()
        results.append({r["doc_id"]: r for r in out.collect()})
        if len(results) < 5:
            assert out.columns == docs.columns
        docs = out
    good, unlike, distinct, cut, packed = results
    assert set(texts) - set(good) == {22, 23, 24, 25}
    assert set(good) - set(unlike) == {0, 1}
    assert set(unlike) - set(distinct) == {41}
    assert set(cut) == set(distinct) == set(packed)
    assert cut[30]["text"] == texts[30] and "shared" not in cut[31]["text"]
    assert re.sub(r"\s+", " ", cut[31]["text"]) == f"{text(31)} {text(32)}"
    assert sum(r["length"] for r in corpus_pipeline.run(spark, root).collect()) > 0
