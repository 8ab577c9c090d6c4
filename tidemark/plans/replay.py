"""Give quarantined rows a second chance: read error documents back as feed rows and load those that now pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import STATISTICS, VISITOR, FeedContract
from tidemark.functions import date_sort_key
from tidemark.operators.dedupe import mark_kept
from tidemark.operators.merge import new_records
from tidemark.operators.quarantine import first_documents, parse_error_log
from tidemark.operators.validate import prepare_statistics, prepare_visitors, statistics_stored_columns, visitor_stored_columns
from tidemark.plans.loads import fits_broadcast, stage
from tidemark.plans.warehouse import Warehouse

# Per feed: its contract, its validation, its stored columns, the date that decides between rows of one address, and its ledger mode.
FEEDS = (
    (VISITOR, prepare_visitors, visitor_stored_columns, "fecha_ultima_vista", "upsert"),
    (STATISTICS, prepare_statistics, statistics_stored_columns, "fecha_open", "append"),
)


def payload_rows(documents: DataFrame, contract: FeedContract) -> DataFrame:
    """Feed rows (``id`` and the contract's text columns) from the payloads of error documents.

    Keys that a payload lacks are null; numbers become the text that is written there.
    """
    fields = ", ".join(f"{c}: string" for c in contract.columns)
    return documents.select("id", F.from_json("malformacion", f"payload struct<{fields}>").alias("_doc")).select("id", "_doc.payload.*")


def replay_errors(wh: Warehouse) -> DataFrame:
    """Validate the error log's documents again and insert the rows of unknown addresses that pass.

    Each feed's documents form one batch, validated and deduplicated as in its daily
    load, with the document's id in place of file and line. Stored rows never change, so a second run recovers nothing.
    Returns ``id``, ``feed``, ``email`` and ``outcome`` of every document:

    * ``unreadable``: its payload is no row of a feed;
    * ``copy``: an earlier document has the same payload;
    * ``rejected``: today's rules reject it as well;
    * ``duplicate``: another row of its address is kept;
    * ``stored``: its feed's table has the address already;
    * ``recovered``: inserted now.
    """
    run_id = wh.new_run_id()
    documents = stage(wh, parse_error_log(wh.error_log()), run_id, "documents")
    first = first_documents(documents).where("feed is not null")
    outcomes = []
    for contract, prepare, stored_columns, date, mode in FEEDS:
        name = contract.name
        rows = prepare(payload_rows(first.where(F.col("feed") == name), contract))
        marked = mark_kept(rows, "email", [date_sort_key(date), F.col("id")], F.col("reason").isNull(), ["id"])
        batch = stage(wh, marked.select("id", "reason", "kept", *stored_columns()), run_id, f"{name}-replay")
        stored = wh.table(name, contract.stored_schema)
        passed = new_records(batch.where("kept"), stored, small_batch=fits_broadcast(batch.where("kept").count(), contract))
        recovered = stage(wh, passed, run_id, f"{name}-recovered")
        out = wh.path("tables", name, run_id)
        if mode == "upsert":
            wh.write_changes(name, recovered.select(*contract.columns), out)
        else:
            recovered.select(*contract.columns).write.parquet(out)
        wh.commit(name, f"replay:{run_id}", run_id, out, mode)
        outcome = F.when(F.col("reason").isNotNull(), "rejected").when(~F.col("kept"), "duplicate").when(F.col("_new").isNull(), "stored").otherwise("recovered")
        new = recovered.select("id", F.lit(True).alias("_new"))
        outcomes.append(batch.join(new, "id", "left").select("id", outcome.alias("outcome")))
    found = documents.select("id", "feed", "email").join(outcomes[0].union(outcomes[1]), "id", "left")
    other = F.when(F.col("feed").isNull(), "unreadable").otherwise("copy")
    return found.withColumn("outcome", F.coalesce("outcome", other))
