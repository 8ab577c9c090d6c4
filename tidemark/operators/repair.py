"""Repair suggestions for rejected addresses: texts that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_valid_address
from tidemark.operators.util import DEFAULT_BROADCAST_ROWS, rows_at_most

WORDS = 1 << 20  # of 64 bits: with 7 million keys, one in ten of the other rows stays


def left_out(rows: DataFrame, text: str) -> DataFrame:
    """``text`` and ``key``: a hash of the text itself and of each text that lacks one of its characters."""
    keys = f"array_distinct(transform(sequence(0, char_length({text})), i -> xxhash64(left({text}, i) || substring({text}, i + 2))))"
    return rows.select(text, F.explode(F.expr(keys)).alias("key"))


def maybe_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key``, a hash, isn't in ``wanted``; none that is there gets lost.

    Each wanted key sets one bit in a table of at most ``WORDS`` rows, which is broadcast.
    """
    word, bit = F.expr(f"key & {WORDS - 1}L"), F.expr("cast(shiftrightunsigned(key, 58) as int)")
    marks = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word")
    return marked.where("getbit(_bits, _bit) = 1").select(rows.columns)


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of texts where inserting, deleting or replacing one character turns one into the other.

    ``left`` and ``right`` have one column each, of distinct texts. Two such texts
    always share a text with one character left out, or one lacks a character of
    the other, so pairs are found by an equality join on those and then verified. Few
    different texts can share a key - no more than there are places and characters to insert - so no
    group is large, whatever the size of the tables. ``left`` should be the smaller side: its
    keys thin out ``right`` before anything of it is shuffled, exactly if they are few and else by ``maybe_in``.
    """
    a, b = left.columns[0], right.columns[0]
    # A text can't match one that is over a character longer than the longest text opposite.
    longest = [side.agg(F.max(F.char_length(name))).first()[0] or 0 for side, name in ((left, a), (right, b))]
    left_keys = left_out(left.where(F.char_length(a) <= longest[1] + 1), a).checkpoint()
    right_keys = left_out(right.where(F.char_length(b) <= longest[0] + 1), b)
    wanted = left_keys.select("key").distinct()
    if rows_at_most(wanted, DEFAULT_BROADCAST_ROWS):
        right_keys = right_keys.join(F.broadcast(wanted), "key", "left_semi")
    else:
        right_keys = maybe_in(right_keys, wanted)
    pairs = left_keys.join(right_keys, "key").where(F.levenshtein(a, b) == 1)
    return pairs.select(a, b).distinct()


def suggest_addresses(feeds: list[DataFrame], stores: list[DataFrame]) -> DataFrame:
    """Stored addresses that rejected feed addresses were probably meant to be.

    ``feeds`` and ``stores`` are frames with an ``email``. Returns ``rejected``,
    ``suggestion`` and ``feed_rows``, the rows of all feeds with the rejected text.
    """
    texts, known = feeds[0].select("email"), stores[0].select("email")
    for feed in feeds[1:]:
        texts = texts.union(feed.select("email"))
    for store in stores[1:]:
        known = known.union(store.select("email"))
    invalid = texts.where(F.col("email").isNotNull() & ~is_valid_address("email"))
    rejected = invalid.groupBy(F.col("email").alias("rejected")).agg(F.count("*").alias("feed_rows")).checkpoint()
    valid = known.where(is_valid_address("email")).select(F.col("email").alias("suggestion")).distinct()
    return one_edit_apart(rejected.select("rejected"), valid).join(rejected, "rejected").select("rejected", "suggestion", "feed_rows")
