"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections apart would give other tokens than training sees, because
tokens cross section borders. So each document is encoded once, tokens are laid
out by their byte offsets, and the offsets are joined to the sections'
intervals. A token that crosses a border counts for the section in which it begins.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_bytes

#: How byte-level vocabularies of ranks split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "doc_id long, n_tokens long, section_bytes array<int>, section_tokens array<int>, n_crossing long"


@functools.lru_cache(maxsize=1)
def byte_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a file of ranks, and the number of bytes of each token."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    length = np.zeros(max(ranks.values()) + 1, np.int64)
    length[list(ranks.values())] = [len(t) for t in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), length


def attribute(ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens that begin in each section, and how many reach over a border.

    ``ends`` are the byte offsets where tokens end; ``borders`` those where sections begin, and the end of the last.
    """
    starts = np.append(0, ends[:-1])[: len(ends)]
    inside = np.searchsorted(borders, starts, side="right")
    counts = np.bincount(inside - 1, minlength=len(borders) - 1)
    return counts, int((ends > borders[np.minimum(inside, len(borders) - 1)]).sum())


def section_token_counts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text and of each of its lines.

    One row per input row: ``doc_id``, ``n_tokens``, ``section_bytes`` and
    ``section_tokens`` (one entry a line; a line holds its line feed), which sum to
    the text's bytes and tokens, and ``n_crossing``, the tokens that cross a border.
    A null or empty text has one empty section and no tokens. A null ``doc_id`` is
    passed through; repeated rows are counted each. Nothing is shuffled.

    ``ranks`` is the path of a ``.tiktoken`` file.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, length = byte_encoder(ranks)
        for batch in batches:
            raw, at = text_bytes(batch.column(1))
            tokens, sizes, counts, crossing = [], [], [], []
            for i, body in enumerate(batch.column(1).to_pylist()):
                own = raw[at[i] : at[i + 1]]
                ends = np.cumsum(length[encoding.encode_ordinary(body or "")])
                borders = np.concatenate([[0], np.flatnonzero(own == 10) + 1, [len(own)]])
                each, over = attribute(ends, borders)
                tokens.append(len(ends))
                sizes.append(np.diff(borders))
                counts.append(each)
                crossing.append(over)
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(sizes, lists), pa.array(counts, lists), pa.array(crossing, pa.int64())],
                names=["doc_id", "n_tokens", "section_bytes", "section_tokens", "n_crossing"],
            )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(count, SCHEMA)
