"""Quarantine: error documents for rejected rows and the shared error log.

A rejected row becomes one JSON document
``{"uuid": <error id>, "payload": {<feed column>: <value>, ...}}`` with every
feed column in feed order and nulls kept.  The error id is a hash of the
feed, the row's file and line and its copy number, so a rerun of the same
batch produces the same ids and repeated identical rows still get distinct
ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import STATISTICS, VISITOR

JSON_OPTIONS = {"ignoreNullFields": "false"}

# Error documents of the older text shape: {"id": n, "payload": {"text": "a | b | c"}}.
TEXT_SEPARATOR = " | "


def error_id(feed: str, row_id: Sequence[str] = ("source_file", "line_no"), occurrence: str = "occurrence") -> Column:
    """Deterministic UUID-shaped id of one rejected row."""
    h = F.sha2(F.concat_ws("|", F.lit(feed), *[F.col(c).cast("string") for c in row_id], F.col(occurrence).cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def visitor_payload() -> Column:
    """Six visitor fields: address and counters as read, dates normalised."""
    return F.struct(*[F.col(c) for c in VISITOR.columns])


def statistics_payload() -> Column:
    """Fifteen engagement fields: badmail as the address test's boolean, dates normalised."""
    return F.struct(*[F.col("badmail_flag").alias(c) if c == "badmail" else F.col(c) for c in STATISTICS.columns])


def error_documents(rejects: DataFrame, feed: str, payload: Column, random_ids: bool = False) -> DataFrame:
    """``source_file, line_no, reason, payload, error_id, malformacion`` for rejected rows.

    ``rejects`` must carry ``reason`` and ``occurrence`` (copy number).  Ids
    are deterministic hashes unless ``random_ids`` asks for random UUIDs (a
    rerun then logs its rejects again under new ids).
    """
    if random_ids:
        rejects = rejects.withColumn("_error_id", F.expr("uuid()"))
        eid = F.col("_error_id")
    else:
        eid = error_id(feed)
    return rejects.select(
        "source_file",
        "line_no",
        "reason",
        F.to_json(payload, JSON_OPTIONS).alias("payload"),
        eid.alias("error_id"),
        F.to_json(F.struct(eid.alias("uuid"), payload.alias("payload")), JSON_OPTIONS).alias("malformacion"),
    )


def corrupt_line_documents(parsed: DataFrame, feed: str) -> DataFrame:
    """``malformacion, error_id`` for landed lines that can't be split: file, line number and text."""
    lines = parsed.where(F.col("status") == "corrupt").withColumn("occurrence", F.lit(1))
    eid = error_id(f"{feed}-line", ("file_name", "line_no"))
    payload = F.struct("file_name", "line_no", "text")
    return lines.select(F.to_json(F.struct(eid.alias("uuid"), payload.alias("payload")), JSON_OPTIONS).alias("malformacion"), eid.alias("error_id"))


def text_documents(rows: DataFrame, columns: Sequence[str], id_col: str = "id") -> DataFrame:
    """The text error shape: fields joined by ' | ' (null as empty) inside ``{"id", "payload": {"text"}}``."""
    text = F.concat_ws(TEXT_SEPARATOR, *[F.coalesce(F.col(c), F.lit("")) for c in columns])
    doc = F.to_json(F.struct(F.col(id_col).alias("id"), F.struct(text.alias("text")).alias("payload")), JSON_OPTIONS)
    return rows.select("source_file", "line_no", text.alias("text"), F.col(id_col).alias("id"), doc.alias("document"))


def next_error_id(error_log: DataFrame) -> int:
    """One above the largest stored id (1 for an empty log); reads only the id column."""
    top = error_log.agg(F.max("id").alias("top")).first()["top"]
    return 1 if top is None else int(top) + 1


def number_new_errors(documents: DataFrame, base: int) -> DataFrame:
    """``id, malformacion`` for new documents, ids unique and at least ``base``.

    ``monotonically_increasing_id`` is unique without any global sort or
    single-partition step; ids are therefore distinct but not contiguous.
    """
    return documents.select((F.lit(base) + F.monotonically_increasing_id()).alias("id"), "malformacion")


def append_errors(error_log: DataFrame, documents: DataFrame) -> DataFrame:
    """The error log with new documents appended under ids above every existing id."""
    new_rows = number_new_errors(documents, next_error_id(error_log))
    return error_log.select("id", "malformacion").unionByName(new_rows)


def parse_error_log(error_log: DataFrame) -> DataFrame:
    """Shape, uuid, feed, address and canonical payload of each stored document.

    Documents are parsed once into Spark's variant type, whose objects keep
    their keys sorted; ``payload_key`` is the payload re-serialised from it,
    so payloads equal as JSON (key order ignored) have equal keys.
    """
    v = F.try_parse_json("malformacion")

    def get(path: str, as_type: str = "variant") -> Column:
        return F.try_variant_get(v, path, as_type)

    def kind(path: str) -> Column:
        return F.schema_of_variant(get(path))

    is_uuid = (kind("$.uuid") == F.lit("STRING")) & kind("$.payload").startswith("OBJECT")
    is_text = get("$.id").isNotNull() & kind("$.payload").startswith("OBJECT") & (kind("$.payload.text") == F.lit("STRING"))
    shape = F.when(is_uuid, F.lit("uuid")).when(is_text, F.lit("text")).otherwise(F.lit("invalid"))
    feed = (
        F.when(get("$.payload.fecha_primera_vista").isNotNull(), F.lit("visitor"))
        .when(get("$.payload.fecha_open").isNotNull(), F.lit("statistics"))
    )
    email_uuid = F.when(kind("$.payload.email") == F.lit("STRING"), get("$.payload.email", "string"))
    email_text = F.substring_index(get("$.payload.text", "string"), TEXT_SEPARATOR, 1)
    return error_log.select(
        "id",
        "malformacion",
        shape.alias("shape"),
        F.when(is_uuid, get("$.uuid", "string")).alias("uuid"),
        F.when(is_uuid, feed).alias("feed"),
        F.when(is_uuid, email_uuid).when(is_text, email_text).alias("email"),
        F.when(is_uuid, F.to_json(get("$.payload"))).alias("payload_key"),
    )


def duplicate_documents(parsed: DataFrame) -> DataFrame:
    """Groups of uuid-shaped documents with equal payloads: first id, size and all ids."""
    return (
        parsed.where(F.col("shape") == "uuid")
        .groupBy("payload_key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") > 1)
        .select("first_id", "copies", "ids")
    )


def first_documents(parsed: DataFrame) -> DataFrame:
    """The uuid-shaped documents without rerun copies: the smallest id of each repeated payload stays.

    The earliest id per payload is a partial aggregate; rows are then matched
    on their unique id, so a payload repeated many times never lands in a
    single join task.
    """
    firsts = parsed.where(F.col("shape") == "uuid").groupBy("payload_key").agg(F.min("id").alias("id"))
    return parsed.where(F.col("shape") == "uuid").join(firsts.select("id"), "id", "left_semi")


def dedupe_error_log(parsed: DataFrame) -> DataFrame:
    """The log without rerun copies of its uuid-shaped documents."""
    keep_uuid = first_documents(parsed)
    others = parsed.where(F.col("shape") != "uuid")
    return keep_uuid.select("id", "malformacion").unionByName(others.select("id", "malformacion"))


def summarize_error_log(parsed: DataFrame) -> DataFrame:
    """Rows, distinct addresses and distinct payloads per shape and feed."""
    return parsed.groupBy("shape", "feed").agg(
        F.count("*").alias("rows"),
        F.count_distinct("email").alias("distinct_emails"),
        F.count_distinct("payload_key").alias("distinct_payloads"),
    )
