"""Hand-written feeds and stored tables with known results after a load."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.contracts import SENTINEL, STATISTICS, VISITOR
from tidemark.operators.merge import insert_only, upsert_visitors, visitor_changes
from tidemark.plans import batches, jobs
from tidemark.plans.loads import run_statistics_load, run_visitor_load
from tidemark.plans.warehouse import Warehouse
from tidemark.streaming.ingest import feed_row_schema

# Invented addresses and values, made up for these tests.
VISITOR_FEED = [
    ("ana@example.com", "05/01/2024 09:00", "20/01/2024 18:30", "3", "2", "1"),
    ("beto@example.com", "8/2/2024 8:5", "09/02/2024 10:00", None, "n/a", "4"),
    ("caro@example.com", "31/02/2024 10:00", None, "1", "1", "1"),
    ("no-at.example.com", "01/03/2024 12:00", "-", "9", "9", "9"),
    (None, "01/03/2024 12:00", "02/03/2024 12:00", "1", "1", "1"),
    ("dani@localhost", "01/03/2024 12:00", "02/03/2024 12:00", "2", "2", "2"),
]
VISITOR_STORE = [
    ("ana@example.com", "01/06/2023 08:00", "10/01/2024 07:00", 40, 10, 5),
    ("zoe@example.com", "02/06/2023 08:00", "03/06/2023 08:00", 7, 0, 0),
]
VISITOR_AFTER = {
    ("ana@example.com", "01/06/2023 08:00", "20/01/2024 18:30", 41, 11, 6),
    ("beto@example.com", "08/02/2024 08:05", "09/02/2024 10:00", 0, 0, 4),
    ("caro@example.com", SENTINEL, SENTINEL, 1, 1, 1),
    ("zoe@example.com", "02/06/2023 08:00", "03/06/2023 08:00", 7, 0, 0),
}


def visitor_feed(spark, rows, file="visitor_a.csv"):
    data = [(*r, file, i + 2) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, feed_row_schema(VISITOR))


def visitor_store(spark, rows):
    return spark.createDataFrame(rows, VISITOR.stored_schema)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_visitor_daily_load(spark):
    batch = batches.visitor_batch(visitor_feed(spark, VISITOR_FEED))
    table = upsert_visitors(batches.visitor_kept(batch), visitor_store(spark, VISITOR_STORE))
    assert _rows(table) == VISITOR_AFTER
    reasons = {r["line_no"]: r["reason"] for r in batch.collect()}
    assert [reasons[i] for i in range(2, 8)] == [None, None, None, "bad_address", "bad_address", "bad_address"]


def test_visitor_script_merge(spark):
    batch = batches.visitor_batch(visitor_feed(spark, VISITOR_FEED))
    table = upsert_visitors(batches.visitor_kept(batch), visitor_store(spark, VISITOR_STORE), merge="script")
    ana = table.where(F.col("email") == "ana@example.com").first()
    assert tuple(ana) == ("ana@example.com", "05/01/2024 09:00", "10/01/2024 07:00", 4, 3, 2)


def test_visitor_initial_load_keeps_counters(spark):
    kept = batches.visitor_kept(batches.visitor_batch(visitor_feed(spark, VISITOR_FEED)))
    ana = kept.where(F.col("email") == "ana@example.com").first()
    assert (ana["vistas_totales"], ana["vistas_anio_actual"], ana["vistas_mes_actual"]) == (3, 2, 1)
    assert kept.count() == 3


def test_changed_rows_law(spark):
    """Applying the changed rows to the store by key gives the daily load."""
    store = visitor_store(spark, VISITOR_STORE)
    kept = batches.visitor_kept(batches.visitor_batch(visitor_feed(spark, VISITOR_FEED)))
    changes = visitor_changes(kept, store)
    labels = {r["email"]: r["change"] for r in changes.collect()}
    assert labels == {"ana@example.com": "update", "beto@example.com": "insert", "caro@example.com": "insert"}
    applied = store.join(changes.select("email"), "email", "left_anti").unionByName(changes.drop("change"))
    assert _rows(applied) == _rows(upsert_visitors(kept, store))


def test_rejected_document(spark):
    errs = batches.visitor_errors(batches.visitor_batch(visitor_feed(spark, VISITOR_FEED)))
    row = errs.where(F.col("line_no") == 5).first()
    import json

    doc = json.loads(row["malformacion"])
    assert doc["uuid"] == row["error_id"]
    assert doc["payload"] == {
        "email": "no-at.example.com", "fecha_primera_vista": "01/03/2024 12:00", "fecha_ultima_vista": SENTINEL,
        "vistas_totales": "9", "vistas_anio_actual": "9", "vistas_mes_actual": "9",
    }


def test_duplicates_latest_wins_and_identical_rows(spark):
    rows = [
        ("x@example.com", "01/01/2024 00:00", "05/01/2024 00:00", "1", "1", "1"),
        ("x@example.com", "01/01/2024 00:00", "09/01/2024 00:00", "2", "2", "2"),
        ("x@example.com", "01/01/2024 00:00", "-", "3", "3", "3"),
    ]
    feed = visitor_feed(spark, rows)
    feed = feed.unionByName(feed.where(F.col("line_no") == 3))  # an identical copy of the winner
    batch = batches.visitor_batch(feed)
    kept = batch.where("kept").collect()
    assert len(kept) == 1 and kept[0]["line_no"] == 3
    errs = batches.visitor_errors(batch).collect()
    assert sorted(r["reason"] for r in errs) == ["duplicate_key"] * 3
    assert len({r["error_id"] for r in errs}) == 3


def test_statistics_load(spark):
    cols = STATISTICS.columns
    rows = [
        ("ana@example.com", "j1", None, None, "08/02/2024 18:30", "09/02/2024 07:15", "2", "0", "09/02/2024 07:16", "1", "0", "https://example.com/a", "192.0.2.1", "Firefox", "Linux"),
        ("beto@example.com", "j1", "HARD", "SI", "-", "9/2/2024 7:5", "1", "0", "-", None, "0", None, "192.0.2.2,192.0.2.3", 'Chrome "beta"', "Android"),
        ("caro@example.com", "j1", None, None, "08/02/2024 18:30", "-", "0", "0", "-", "0", "0", None, None, None, None),
        ("@x@example.com", "j1", None, None, "08/02/2024 18:30", "09/02/2024 07:15", "1", "0", "09/02/2024 07:16", "1", "0", None, None, None, None),
    ]
    feed = spark.createDataFrame([(*r, "stats.csv", i + 2) for i, r in enumerate(rows)], feed_row_schema(STATISTICS))
    store = spark.createDataFrame([("ana@example.com",) + (None,) * 14], STATISTICS.stored_schema)
    batch = batches.statistics_batch(feed)
    table = insert_only(batches.statistics_kept(batch), store)
    got = {r["email"]: r for r in table.collect()}
    assert set(got) == {"ana@example.com", "beto@example.com"}
    beto = got["beto@example.com"]
    assert beto["badmail"] is False and beto["fecha_envio"] == SENTINEL and beto["fecha_open"] == "09/02/2024 07:05"
    assert beto["clicks"] is None and beto["navegadores"] == 'Chrome "beta"'
    assert got["ana@example.com"]["jyv"] is None  # stored rows are never updated
    import json

    errs = {r["line_no"]: r for r in batches.statistics_errors(batch).collect()}
    assert errs[4]["reason"] == "no_open_date" and json.loads(errs[4]["payload"])["badmail"] is False
    assert errs[5]["reason"] == "bad_address" and json.loads(errs[5]["payload"])["badmail"] is True


def test_rerun_changes_nothing_and_errors_logged_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    store_path = scratch + "-store"
    visitor_store(spark, VISITOR_STORE).write.parquet(store_path)
    wh.register("visitor", store_path)
    feed = visitor_feed(spark, VISITOR_FEED)
    first = run_visitor_load(wh, feed)
    assert first.applied and _rows(first.table) == VISITOR_AFTER
    n_errors = wh.error_log().count()
    again = run_visitor_load(wh, feed)
    assert not again.applied and _rows(again.table) == VISITOR_AFTER
    assert wh.error_log().count() == n_errors == 3
    totals = wh.totals().first()
    assert (totals["read"], totals["rejected"], totals["inserted"], totals["updated"], totals["balanced"]) == (6, 3, 2, 1, True)


def test_empty_batch_leaves_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    store_path = scratch + "-store"
    visitor_store(spark, VISITOR_STORE).write.parquet(store_path)
    wh.register("visitor", store_path)
    result = run_visitor_load(wh, visitor_feed(spark, []), batch_id="empty")
    assert _rows(result.table) == set(VISITOR_STORE)


def test_statistics_warehouse_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    feed = spark.createDataFrame(
        [("a@example.com", "j", None, None, "01/01/2024 10:00", "01/01/2024 11:00", "1", "0", "-", "0", "0", None, None, None, None, "s.csv", 2)],
        feed_row_schema(STATISTICS),
    )
    result = run_statistics_load(wh, feed)
    assert result.table.count() == 1
    assert run_statistics_load(wh, feed).table.count() == 1


def test_broadcast_and_shuffle_merges_agree(spark, data_dir):
    import os

    from tidemark.operators.merge import new_records
    from tidemark.sources import read_table

    root = os.path.join(data_dir, "sf0.001")
    kept = batches.visitor_kept(batches.visitor_batch(read_table(spark, root, "visit_feed")))
    store = read_table(spark, root, "visitor_store")
    assert _rows(upsert_visitors(kept, store, small_batch=True)) == _rows(upsert_visitors(kept, store))
    skept = batches.statistics_kept(batches.statistics_batch(read_table(spark, root, "mail_feed")))
    sstore = read_table(spark, root, "mail_store")
    assert _rows(new_records(skept, sstore, small_batch=True)) == _rows(new_records(skept, sstore))


def test_random_error_ids_are_consistent_within_a_document(spark):
    import json

    from tidemark.operators.quarantine import error_documents, visitor_payload

    batch = batches.visitor_batch(visitor_feed(spark, VISITOR_FEED))
    docs = error_documents(batch.where(~F.col("kept")), "visitor", visitor_payload(), random_ids=True).collect()
    assert len({d["error_id"] for d in docs}) == len(docs) == 3
    assert all(json.loads(d["malformacion"])["uuid"] == d["error_id"] for d in docs)


@pytest.mark.parametrize("small_batch", [False, True])
def test_case_insensitive_key_option(spark, small_batch):
    # Made-up rows: the feed writes a stored address with other letter case.
    feed = visitor_feed(spark, [("Ana@Example.com", "05/01/2024 09:00", "20/01/2024 18:30", "3", "2", "1")])
    store = visitor_store(spark, VISITOR_STORE)
    exact = upsert_visitors(batches.visitor_kept(batches.visitor_batch(feed)), store, small_batch=small_batch)
    assert {r["email"] for r in exact.collect()} == {"ana@example.com", "zoe@example.com", "Ana@Example.com"}
    kept = batches.visitor_kept(batches.visitor_batch(feed, collation="UNICODE_CI_AI"))
    folded = {r["email"]: r for r in upsert_visitors(kept, store, small_batch=small_batch, collation="UNICODE_CI_AI").collect()}
    assert set(folded) == {"ana@example.com", "zoe@example.com"}
    assert folded["ana@example.com"]["vistas_totales"] == 41


def test_collated_batch_keeps_one_row_per_folded_address(spark):
    rows = [("ana@example.com", "01/01/2024 00:00", "05/01/2024 00:00", "1", "1", "1"),
            ("ANA@example.com", "01/01/2024 00:00", "09/01/2024 00:00", "2", "2", "2")]
    kept = batches.visitor_kept(batches.visitor_batch(visitor_feed(spark, rows), collation="UNICODE_CI_AI")).collect()
    assert [r["email"] for r in kept] == ["ANA@example.com"]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_collated_load_holds_one_row_per_folded_address(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    collated = jobs.visitor_load_collated(spark, root)
    exact = jobs.visitor_daily_load(spark, root)
    folded = F.collate(F.col("email"), jobs.ADDRESS_COLLATION)
    assert collated.groupBy(folded).count().where("count > 1").count() == 0
    # Every stored address stays; collated keys only merge, never add.
    stored = spark.read.parquet(os.path.join(root, "visitor_store.parquet")).select("email")
    assert stored.join(collated, "email", "left_anti").count() == 0
    assert collated.join(exact, "email", "left_anti").count() == 0
    assert collated.count() <= exact.count()
