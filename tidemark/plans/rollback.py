"""Undo the load of one visitor file although later files have changed the same rows since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contracts import VISITOR
from tidemark.operators.history import file_order, visitor_versions
from tidemark.operators.util import DEFAULT_BROADCAST_ROWS, rows_at_most
from tidemark.plans.batches import visitor_kept_by_file
from tidemark.plans.warehouse import Warehouse


def undo_visitor_file(wh: Warehouse, source_file: str, feed: DataFrame, files: DataFrame, before: DataFrame) -> DataFrame:
    """The stored visitor table as if ``source_file`` had never been loaded; it becomes the warehouse's table.

    ``feed`` holds the rows of all loaded files, ``files`` when each landed, ``before`` the table before the
    first of them. Only addresses that the file loaded are computed again, from their rows in all other files. The ledger
    still lists the file as loaded, so no later run takes it again. Undoing it twice changes nothing.
    """
    batch = f"undo:{source_file}"
    if wh.applied(VISITOR.name, batch):
        return wh.table(VISITOR.name, VISITOR.stored_schema)
    touched = visitor_kept_by_file(feed.where(F.col("source_file") == source_file)).select("email").checkpoint()
    others = feed.where(F.col("source_file") != source_file)
    if rows_at_most(touched, DEFAULT_BROADCAST_ROWS):  # then no other address is validated again
        others = others.join(F.broadcast(touched), "email", "left_semi")
    others = visitor_kept_by_file(others).join(touched, "email", "left_semi")
    versions = visitor_versions(others, file_order(files, VISITOR.name), before.join(touched, "email", "left_semi"))
    again = versions.where("is_current").select(*VISITOR.columns)
    run_id = wh.new_run_id()
    out = wh.path("tables", VISITOR.name, run_id)
    table = wh.table(VISITOR.name, VISITOR.stored_schema)
    table.join(touched, "email", "left_anti").select(*VISITOR.columns).unionByName(again).write.parquet(out)
    wh.commit(VISITOR.name, batch, run_id, out, "snapshot")
    return wh.table(VISITOR.name, VISITOR.stored_schema)
