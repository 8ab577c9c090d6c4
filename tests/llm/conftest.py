import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row long, content string, kept string"


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def corpus():
    """Made-up documents with copies, shared passages, odd characters, nulls, repeated rows and ids."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéñ'") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long_passage = prose(20), prose(90)
    texts = [prose(rng.randint(1, 60)) for _ in range(60)]
    texts += [f"{prose(15)} {passage} {prose(rng.randint(0, 9))}" for _ in range(12)]
    texts += [f"{long_passage}\n{prose(k % 4)}" for k in range(15)]
    texts += [prose(40).upper()] * 3 + [passage.replace(" ", "\n")] * 2 + ["Same Line\n" * 30, "a b c d e " * 12]
    texts += ["", "", None, None, "   \n\t ", "x", "<|endoftext|> don't <|startoftext|>x", "ÉCOLE Éá   x y Σας", "a" * 3000, "#$%& | <>" * 40]
    texts += [prose(6000), "\x0b\x0cone\rtwo\x00three"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(i, t, "en", f"host{k % 3}", 1, k, "x", "y") for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    rows += rows[5:8] + [(None, texts[3], None, None, None, None, None, None), (None, None, None, None, None, None, None, None), (rows[9][0], texts[20], None, "host1", 0, 0, "", "")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
