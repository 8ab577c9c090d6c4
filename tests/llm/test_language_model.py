import math
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tidemark.llm.language_model import score_documents


def check(docs, corpus, vocabulary, order=3):
    library = Tokenizer.from_file(vocabulary)
    texts = [(r[0], library.encode(r[1] or "", add_special_tokens=False).ids) for r in corpus]
    runs = lambda ids: Counter(tuple(ids[k : k + n]) for n in range(1, order + 1) for k in range(len(ids) - n + 1))
    every = Counter()
    for _, ids in texts:
        every.update(runs(ids))
    total = sum(len(ids) for _, ids in texts)

    def token_score(run, own):
        if len(run) == 1:
            return every[run] / total
        others = every[run] - own[run]
        before = every[run[:-1]] - (own[run[:-1]] if len(run) > 2 else 0)
        return others / before if others else 0.4 * token_score(run[1:], own)

    want = []
    for i, ids in texts:
        own = runs(ids)
        score = sum(math.log(token_score(tuple(ids[max(0, k + 1 - order) : k + 1]), own)) for k in range(len(ids)))
        want.append((-1 if i is None else i, len(ids), score))
    got = [(-1 if r[0] is None else r[0], r[1], r[2]) for r in score_documents(docs, vocabulary, order=order).collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want), strict=True):
        assert g[:2] == w[:2] and g[2] == pytest.approx(w[2], rel=1e-5, abs=1e-6)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_version(docs, corpus, vocabulary, order):
    check(docs, corpus, vocabulary, order)


def test_a_document_may_repeat_a_pair_any_number_of_times(spark, vocabulary):
    """Made-up texts; one repeats a pair more often than 16 bits can count."""
    corpus = [(1, "again " * 70_000), (2, "again " * 5), (3, "never again")]
    check(spark.createDataFrame(corpus, "doc_id long, text string"), corpus, vocabulary)


def test_text_chained_from_common_pairs_scores_below_prose(spark, vocabulary):
    """Made-up texts; the last has only pairs that others have, but no three tokens in a row."""
    corpus = [(k, text) for k, text in enumerate(["the cat sat down"] * 3 + ["a cat ran off"] * 3 + ["the cat ran off"])]
    scores = {r["doc_id"]: r["log_score"] for r in score_documents(spark.createDataFrame(corpus, "doc_id long, text string"), vocabulary).collect()}
    pairs_only = {r["doc_id"]: r["log_score"] for r in score_documents(spark.createDataFrame(corpus, "doc_id long, text string"), vocabulary, order=2).collect()}
    assert scores[6] < pairs_only[6] and scores[0] > pairs_only[0]


def test_empty_table(no_docs, vocabulary):
    assert score_documents(no_docs, vocabulary).collect() == []
