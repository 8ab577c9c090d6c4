"""Quality rules for documents, with a verdict on each host.

Rules look at one document at a time. Their failures are then counted by host
and each host's failure rate is shrunk towards that of all hosts with a beta
prior fitted to the hosts themselves, so that a host with three documents isn't
judged as surely as one with three million. Documents of hosts that mostly
fail go, even if they pass the rules. All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import content_key
from tidemark.operators.util import broadcast_if_small

MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
SPACES = "\t\n\x0b\x0c\r"
#: Hosts go whose shrunk failure rate is above this.
HOST_FAILURE_RATE = 0.5
#: Bounds on the prior's weight, in documents.
PRIOR_DOCUMENTS = (2.0, 10_000.0)


def _words(text: Column) -> Column:
    for c in SPACES:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def rule_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of every whole text, and ``base_failed``.

    ``n_repeat_words`` counts words inside five-word windows that occur at
    least twice in the text. Windows are compared by 64-bit hash. Each step
    is a projection of its own, so that arrays are built once.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" " + SPACES)) != "")
    own = docs.columns
    out = docs.withColumns({"_words": _words(body), "_lines": lines, "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long")})
    out = out.select(
        *own,
        "_words",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, WINDOW)))).alias("_all"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    windows = F.slice("_all", 1, F.greatest(F.size("_all") - (WINDOW - 1), F.lit(0)))
    out = out.select(*own, *counts, windows.alias("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.select(*own, *counts, F.when(some, placed).alias("_placed"))
    again = F.filter(
        "_placed", lambda x, k: (x.h == F.get("_placed", k - 1).h).eqNullSafe(True) | (x.h == F.get("_placed", k + 1).h).eqNullSafe(True)
    )
    out = out.select(*own, *counts, F.sort_array(F.transform(again, lambda x: x.i)).alias("_again"))
    until_next = F.transform("_again", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", k + 1) - i, F.lit(WINDOW))))
    covered = F.aggregate(until_next, F.lit(0).cast("long"), lambda total, n: total + n)
    out = out.select(*own, *counts, F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def host_rates(judged: DataFrame) -> DataFrame:
    """Each host's documents, failures and shrunk failure rate.

    The prior's mean is the failure rate of all documents. Its weight comes
    from how far the hosts' rates spread beyond what chance alone would make.
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed")).checkpoint()
    rate = F.col("failed") / F.col("n")
    all_hosts = hosts.agg((F.sum("failed") / F.sum("n")).alias("mean")).first()
    mean = all_hosts["mean"] or 0.0
    chance = mean * (1 - mean)
    spread = hosts.agg(F.avg((rate - mean) * (rate - mean) - F.lit(chance) / F.col("n")).alias("v")).first()["v"] or 0.0
    least, most = PRIOR_DOCUMENTS
    weight = min(max(chance / spread - 1, least), most) if spread > 0 else most
    return hosts.withColumn("host_rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts and verdict for every row: ``kept`` unless the rules or its host's verdict reject it.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rate, content``; ``content``
    identifies the row's text (see ``rows.keep_rows``). A null text has no
    words and fails; a null host has no verdict (null ``host_rate``); repeated
    rows are judged alike and each count for their host. An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(host).alias("host"))
    judged = rule_features(rows.withColumn("content", content_key("text"))).drop("text").checkpoint()
    rates = host_rates(judged).select("host", "host_rate")
    good_host = F.coalesce(F.col("host_rate") <= HOST_FAILURE_RATE, F.lit(True))
    return judged.join(broadcast_if_small(rates), "host", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & good_host).alias("kept"),
        "host_rate",
        "content",
    )
