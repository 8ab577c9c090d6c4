"""Jobs over the ``documents`` and ``embeddings`` tables: each takes ``(spark, root)`` and applies one corpus operator to a whole table.

Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact_dedup, language, language_model, packing, quality, sharding, simhash, substring_dedup, token_counts, token_file, vector_codes, whitening
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document, whether it fails them, and whether it and its host are kept."""
    return quality.judge_documents(read_table(spark, root, "documents")).drop("content")


def bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of both."""
    return bpe.encode_and_decode(read_table(spark, root, "documents"), vocabulary_path(WORD_VOCABULARY))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary_path(WORD_VOCABULARY))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, root, "documents"))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log score of every document under a model of all others."""
    return language_model.score_documents(read_table(spark, root, "documents"), vocabulary_path(WORD_VOCABULARY))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).drop("content")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, written and read back: place, length and checksum of each document's ids."""
    path = new_run_dir(spark, "token-files")
    token_file.write_token_files(read_table(spark, root, "documents"), path, vocabulary_path(WORD_VOCABULARY))
    return token_file.read_token_files(spark, path)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts and which of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents")).drop("content")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many lie in passages of earlier documents, and a digest of the others."""
    cut = substring_dedup.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.section_token_counts(read_table(spark, root, "documents"), vocabulary_path(BYTE_RANKS))


SHARDS = 40


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt to 40 shards whose counts are at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = sharding.assign_shards(docs, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings as eight codes each, with their errors and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 leading whitened components of all embeddings."""
    return whitening.whiten_vectors(read_table(spark, root, "embeddings"))
