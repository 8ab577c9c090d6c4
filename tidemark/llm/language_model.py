"""Score documents by a stupid-backoff model of all other documents.

The model counts runs of one to ``order`` tokens over the whole corpus. A token
scores the share that its run has of all occurrences of the tokens before it. If no
other document has the run, the next shorter one counts, times ``BACKOFF``, down to
the token's share of all tokens.

Documents are dealt out to blocks. Each block asks once for every different run it
has, giving its own count; the runs are dealt out by hash and summed, and the
answers return to the blocks, which score their documents. So a common run costs
no more than one entry a block, and nothing is held for the whole corpus at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bpe import WordEncoder, speculative_encoder
from tidemark.llm.words import text_slices

BACKOFF = 0.4
#: Tokens in the longest runs counted; a run of up to four fits a 64-bit key.
ORDER = 3
#: Tokens of text in a block, on average; a token takes about a hundred bytes of working arrays.
BLOCK_TOKENS = 1 << 20
#: Tokens of text whose runs one group counts, on average.
GROUP_TOKENS = 1 << 22
#: Text encoded at once.
SLICE_BYTES = 1 << 20

COUNTS = "block long, runs long, key binary, count binary"


def hash_group(keys: np.ndarray, groups: int) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)


def planes(values: np.ndarray) -> bytes:
    """64-bit values as all their first bytes, all their second bytes and so on, which compresses well if they are sorted or small."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes | pa.Buffer, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def encoded(texts: pa.ChunkedArray, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts and the number that each text has."""
    ids, sizes = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    for chunk in texts.chunks:
        for _, _, words in text_slices(chunk, SLICE_BYTES):
            new, at = encoder.encode_documents(words)
            ids.append(new.astype(np.uint16))
            sizes.append(np.diff(at))
    return np.concatenate(ids), np.concatenate(sizes)


def token_runs(ids: np.ndarray, depth: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``n`` tokens within a document, and the place of each run's last token.

    ``depth`` counts the tokens before each in its document. Ones fill the bits above the run: no token has such an id.
    """
    last = np.flatnonzero(depth >= n - 1).astype(np.int32)
    keys = np.zeros(len(last), np.uint64)
    for k in range(n - 1, -1, -1):
        keys = keys << np.uint64(16) | ids[last - k]
    return keys | np.uint64((1 << 64) - (1 << 16 * n) if n < 4 else 0), last


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the value before."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for values in columns:
        new[1:] |= values[1:] != values[:-1]
    return new


def depths(sizes: np.ndarray) -> np.ndarray:
    return np.arange(int(sizes.sum()), dtype=np.int32) - np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)


def score_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``log_score`` (the sum over its tokens) and ``mean_log_score``.

    A document's own runs of two and more tokens don't speak for it: they are taken off the
    counts before it is scored. The first token has none before it and scores its share of all tokens.
    A text without tokens, null included, scores 0 with a null mean. Null
    ids are passed through, repeated rows scored each (and seen by each other). An empty table gives no rows.
    """
    if not 2 <= order <= 4:
        raise ValueError(f"order must be 2, 3 or 4, not {order}")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks, groups = (max(4, size // 3 // tokens) for tokens in (BLOCK_TOKENS, GROUP_TOKENS))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)))

    def ask(texts: pa.Table) -> pa.Table:
        ids, sizes = encoded(texts.column("text"), speculative_encoder(vocabulary))
        depth, keys, counts = depths(sizes), [], []
        for n in range(order, 0, -1):
            found = np.sort(token_runs(ids, depth, n)[0])
            at = np.flatnonzero(starts_of(found))
            keys.append(found[at])
            counts.append(np.diff(at, append=len(found)))
        keys.append(np.array([(1 << 64) - 1], np.uint64))  # the empty run, which every token follows
        counts.append(np.array([len(ids)]))
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        group = hash_group(keys, groups)
        by_group = np.argsort(group, kind="stable")
        keys, counts, group = keys[by_group], counts[by_group], group[by_group]
        at = np.append(np.flatnonzero(starts_of(group)), len(group))
        spans = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
        return pa.table(
            {
                "block": pa.array([texts.column("block")[0].as_py()] * len(spans), pa.int64()),
                "runs": pa.array(group[at[:-1]].astype(np.int64)),
                "key": pa.array([planes(keys[a:b]) for a, b in spans], pa.binary()),
                "count": pa.array([planes(counts[a:b]) for a, b in spans], pa.binary()),
            }
        )

    def answer(asked: pa.Table) -> pa.Table:
        """The same rows with every run's count in the whole corpus, without the keys."""
        every = np.concatenate([from_planes(k.as_buffer(), "<u8") for k in asked.column("key")])
        by_key = np.argsort(every, kind="stable")
        new = starts_of(every[by_key])
        del every
        sums = np.add.reduceat(np.concatenate([from_planes(c.as_buffer(), "<i8") for c in asked.column("count")])[by_key], np.flatnonzero(new))
        totals = np.empty(len(by_key), np.int64)
        totals[by_key] = sums[np.cumsum(new) - 1]
        sizes = pa.compute.binary_length(asked.column("key")).to_numpy() // 8
        parts = np.split(totals, np.cumsum(sizes)[:-1])
        return pa.table({"block": asked.column("block"), "runs": asked.column("runs"), "total": pa.array([planes(t) for t in parts], pa.binary())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids, sizes = encoded(texts.column("text"), speculative_encoder(vocabulary))
        depth, doc = depths(sizes), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        found, keys = {}, []
        for n in range(order, 0, -1):
            run, last = token_runs(ids, depth, n)
            by_key = np.argsort(run, kind="stable")
            run, last = run[by_key], last[by_key]
            new = starts_of(run)
            own = starts_of(run, doc[last])  # within a run, documents come in order
            times = np.diff(np.flatnonzero(own), append=len(run)).astype(np.int32)
            found[n] = last, (np.cumsum(new) - 1).astype(np.int32), np.repeat(times, times)
            keys.append(run[new])
        distinct = [len(k) for k in keys]
        keys = np.concatenate([*keys, np.array([(1 << 64) - 1], np.uint64)])
        parts = sorted(zip(answers.column("runs").to_pylist(), answers.column("total").to_pylist(), strict=True))
        totals = np.empty(len(keys), np.int64)
        totals[np.argsort(hash_group(keys, groups), kind="stable")] = np.concatenate([from_planes(t, "<i8") for _, t in parts])
        totals_of = dict(zip(range(order, 0, -1), np.split(totals[:-1], np.cumsum(distinct)[:-1]), strict=True))
        last, which, _ = found[1]
        before = np.zeros(len(ids), np.int64)  # occurrences of the run that ends at each token
        before[last] = totals_of[1][which]
        scores = np.log(np.maximum(before, 1)) - np.log(max(int(totals[-1]), 1))
        for n in range(2, order + 1):
            last, which, own = found[n]
            others = totals_of[n][which] - own
            known = others > 0
            scores[last[~known]] += np.log(BACKOFF)
            scores[last[known]] = np.log(others[known] / before[last[known] - 1])
            before = np.zeros(len(ids), np.int64)
            before[last] = others
        sums = np.bincount(doc, scores, minlength=len(sizes)).astype(np.float64)  # whole numbers if there are no tokens
        return pa.table({"doc_id": texts.column("doc_id"), "n_tokens": sizes, "log_score": sums})

    asked = rows.groupBy("block").applyInArrow(ask, COUNTS)
    answers = asked.groupBy("runs").applyInArrow(answer, "block long, runs long, total binary")
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_tokens long, log_score double")
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_tokens"))
