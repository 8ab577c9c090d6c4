"""File-by-file ingest: order, re-delivery and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.contracts import STATISTICS, VISITOR
from tidemark.plans import rollback
from tidemark.plans.rollback import undo_visitor_file
from tidemark.plans.warehouse import Warehouse
from tidemark.streaming.hits import HIT_SCHEMA, WINDOW_SCHEMA, HitStore, run_dedup, run_hourly_windows
from tidemark.streaming.ingest import feed_row_schema, incremental_ingest

# Made-up feed files for the test.
FILES = {
    "day1.csv": [("u@example.com", "01/01/2024 10:00", "01/01/2024 10:00", "1", "1", "1")],
    "day2.csv": [("u@example.com", "02/01/2024 10:00", "02/01/2024 10:00", "1", "1", "1")],
    "day3.csv": [("u@example.com", "03/01/2024 10:00", "03/01/2024 10:00", "1", "1", "1"),
                 ("w@example.com", "03/01/2024 10:00", "03/01/2024 10:00", "4", "4", "4")],
}


def _land(spark, landing, i, name):
    rows = [(*r, name, j + 2) for j, r in enumerate(FILES[name])]
    spark.createDataFrame(rows, feed_row_schema(VISITOR)).coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))


def test_ingest_each_file_once(spark, scratch):
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    _land(spark, landing, 0, "day1.csv")
    _land(spark, landing, 1, "day2.csv")
    incremental_ingest(spark, landing, VISITOR, wh, cp)
    # Restart with one new file and one re-delivered name.
    _land(spark, landing, 2, "day3.csv")
    _land(spark, landing, 3, "day2.csv")
    incremental_ingest(spark, landing, VISITOR, wh, cp)
    got = {r["email"]: r for r in wh.table("visitor", VISITOR.stored_schema).collect()}
    # First load inserts u with 1, each later file adds 1: day2 and day3 once each.
    assert got["u@example.com"]["vistas_totales"] == 3
    assert got["u@example.com"]["fecha_primera_vista"] == "01/01/2024 10:00"
    assert got["u@example.com"]["fecha_ultima_vista"] == "03/01/2024 10:00"
    assert got["w@example.com"]["vistas_totales"] == 4
    assert len(wh.applied_batches("visitor")) == 3


def test_waiting_files_load_in_one_run_with_the_result_of_one_load_each(spark, scratch):
    landing = os.path.join(scratch, "landing")
    largest = str((1 << 63) - 2)  # made-up rows: a counter close to its limit, a rejected row and a name that lands twice
    files = [
        ("b.csv", [("s@x.com", 1, "5"), ("u@x.com", 1, largest), ("u@x.com", 2, "7"), ("bad", 1, "1")]),
        ("a.csv", [("u@x.com", 3, "1"), ("w@x.com", 3, "4")]),
        ("b.csv", [("s@x.com", 1, "5"), ("u@x.com", 1, largest), ("u@x.com", 2, "7"), ("bad", 1, "1")]),
        ("c.csv", [("s@x.com", 4, "1"), ("w@x.com", 2, "9"), ("u@x.com", 5, "1")]),
    ]
    for i, (name, rows) in enumerate(files):
        rows = [(e, f"0{d}/01/2024 10:00", f"0{d}/01/2024 11:00", n, n, largest, name, j + 2) for j, (e, d, n) in enumerate(rows)]
        spark.createDataFrame(rows, feed_row_schema(VISITOR)).coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))
    stored = os.path.join(scratch, "stored")
    spark.createDataFrame([("s@x.com", "01/01/2020 10:00", "01/01/2020 10:00", 3, None, 1)], VISITOR.stored_schema).write.parquet(stored)
    found = []
    for at_once, alone in ((1, ()), (10, ()), (10, ("a.csv",))):
        wh = Warehouse(spark, os.path.join(scratch, f"wh{len(found)}"))
        wh.register("visitor", stored)
        incremental_ingest(spark, landing, VISITOR, wh, os.path.join(scratch, f"cp{len(found)}"), files_per_trigger=at_once, alone=alone)
        totals = wh.totals().groupBy("feed", "balanced").agg(*[F.sum(c) for c in ("read", "rejected", "duplicates", "inserted", "updated")])
        errors = sorted(r["malformacion"] for r in wh.error_log().collect())
        found.append((sorted(map(tuple, wh.table("visitor", VISITOR.stored_schema).collect())), errors, wh.applied_batches("visitor"), totals.collect()))
        runs = {r["run_id"] for r in wh._ledger_rows("visitor")} - {"initial"}
        assert len(runs) == (1 if at_once > 1 and not alone else 3)
    assert found[0] == found[1] == found[2]
    assert found[0][0][0] == ("s@x.com", "01/01/2020 10:00", "04/01/2024 11:00", 5, None, 3)


def test_of_waiting_engagement_files_the_first_with_an_address_counts(spark, scratch):
    landing, empty = os.path.join(scratch, "landing"), dict.fromkeys(STATISTICS.columns, "")
    # Made-up rows: an address in three files, one twice in a file, and a rejected one.
    for i, (name, rows) in enumerate([("b.csv", [("u@x.com", "B1", 1), ("u@x.com", "B2", 2)]), ("a.csv", [("u@x.com", "A", 9), ("w@x.com", "A", 1), ("bad", "A", 1)]), ("c.csv", [("w@x.com", "C", 5)])]):
        rows = [(*(empty | {"email": e, "jyv": code, "fecha_envio": "01/01/2024 09:00", "fecha_open": f"0{d}/01/2024 10:00"}).values(), name, j + 2) for j, (e, code, d) in enumerate(rows)]
        spark.createDataFrame(rows, feed_row_schema(STATISTICS)).coalesce(1).write.parquet(os.path.join(landing, f"a{i}"))
    found = []
    for at_once in (1, 10):
        wh = Warehouse(spark, os.path.join(scratch, f"wh{at_once}"))
        incremental_ingest(spark, landing, STATISTICS, wh, os.path.join(scratch, f"cp{at_once}"), files_per_trigger=at_once)
        errors = sorted(r["malformacion"] for r in wh.error_log().collect())
        found.append((sorted(map(tuple, wh.table("statistics", STATISTICS.stored_schema).collect())), errors, wh.applied_batches("statistics")))
        assert len({r["run_id"] for r in wh._ledger_rows("statistics")}) == (3 if at_once == 1 else 1)
    assert found[0] == found[1]
    assert [r[:2] for r in found[0][0]] == [("u@x.com", "B2"), ("w@x.com", "A")]


class _CrashingWarehouse(Warehouse):
    """Fails once, around the ledger commit of one file, as a lost driver would."""

    def __init__(self, spark, root, crash_file, after_commit):
        super().__init__(spark, root)
        self.crash_file = crash_file
        self.after_commit = after_commit

    def commit(self, feed, batch_id, run_id, path, mode):
        crash = batch_id.endswith(":" + self.crash_file)
        if crash and not self.after_commit:
            raise RuntimeError("made-up failure before the ledger commit")
        super().commit(feed, batch_id, run_id, path, mode)
        if crash:
            raise RuntimeError("made-up failure after the ledger commit")


# Made-up file with one rejected row, to count its error documents.
BAD_FILE = [("not-an-address", "02/01/2024 10:00", "02/01/2024 10:00", "1", "1", "1"),
            ("u@example.com", "02/01/2024 11:00", "02/01/2024 11:00", "1", "1", "1")]


@pytest.mark.parametrize("after_commit", [False, True])
def test_restart_after_a_crash_inside_a_batch(spark, scratch, after_commit):
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    _land(spark, landing, 0, "day1.csv")
    rows = [(*r, "bad.csv", j + 2) for j, r in enumerate(BAD_FILE)]
    spark.createDataFrame(rows, feed_row_schema(VISITOR)).coalesce(1).write.parquet(os.path.join(landing, "a1"))
    _land(spark, landing, 2, "day3.csv")
    crashing = _CrashingWarehouse(spark, os.path.join(scratch, "wh"), "bad.csv", after_commit)
    with pytest.raises(Exception):
        incremental_ingest(spark, landing, VISITOR, crashing, cp)
    # The restarted stream replays the unfinished batch, then carries on.
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    incremental_ingest(spark, landing, VISITOR, wh, cp)
    got = {r["email"]: r for r in wh.table("visitor", VISITOR.stored_schema).collect()}
    # day1 inserts u with 1; bad.csv and day3 add 1 each, once.
    assert got["u@example.com"]["vistas_totales"] == 3
    assert got["u@example.com"]["fecha_ultima_vista"] == "03/01/2024 10:00"
    assert got["w@example.com"]["vistas_totales"] == 4
    assert len(wh.applied_batches("visitor")) == 3
    docs = wh.error_log().where(F.col("malformacion").contains("not-an-address")).count()
    assert docs == 1


@pytest.mark.parametrize("after_commit", [False, True])
def test_a_failing_file_of_its_own_run_holds_back_no_earlier_one(spark, scratch, after_commit):
    landing, cp, root = (os.path.join(scratch, n) for n in ("landing", "cp", "wh"))
    for i, name in enumerate(["day1.csv", "day2.csv", "day3.csv"]):
        _land(spark, landing, i, name)
    with pytest.raises(Exception):
        incremental_ingest(spark, landing, VISITOR, _CrashingWarehouse(spark, root, "day2.csv", after_commit), cp, files_per_trigger=10, alone=["day2.csv"])
    assert len(Warehouse(spark, root).applied_batches("visitor")) == 1 + after_commit
    wh = Warehouse(spark, root)
    incremental_ingest(spark, landing, VISITOR, wh, cp, files_per_trigger=10, alone=["day2.csv"])
    got = {r["email"]: (r["vistas_totales"], r["fecha_ultima_vista"]) for r in wh.table("visitor", VISITOR.stored_schema).collect()}
    assert got == {"u@example.com": (3, "03/01/2024 10:00"), "w@example.com": (4, "03/01/2024 10:00")}


def test_a_file_loaded_with_others_can_be_undone_alone(spark, scratch):
    landing, cp = os.path.join(scratch, "landing"), os.path.join(scratch, "cp")
    for i, name in enumerate(["day1.csv", "day2.csv", "day3.csv"]):
        _land(spark, landing, i, name)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    incremental_ingest(spark, landing, VISITOR, wh, cp, files_per_trigger=10)
    files = spark.createDataFrame([("visitor", n, dt.datetime(2024, 1, i + 1)) for i, n in enumerate(FILES)], "feed string, file_name string, landed_at timestamp_ntz")
    feed = spark.read.schema(feed_row_schema(VISITOR)).option("recursiveFileLookup", "true").parquet(landing)
    undo_visitor_file(wh, "day1.csv", feed, files, spark.createDataFrame([], VISITOR.stored_schema))
    _land(spark, landing, 3, "day1.csv")
    incremental_ingest(spark, landing, VISITOR, wh, cp, files_per_trigger=10)
    got = {r["email"]: (r["vistas_totales"], r["fecha_primera_vista"]) for r in wh.table("visitor", VISITOR.stored_schema).collect()}
    assert got == {"u@example.com": (2, "02/01/2024 10:00"), "w@example.com": (4, "03/01/2024 10:00")}


@pytest.mark.parametrize("few, validated", [(10, {"u@example.com"}), (0, {"u@example.com", "w@example.com"})])
def test_undoing_a_file_validates_only_its_addresses_if_they_are_few(spark, scratch, monkeypatch, few, validated):
    feed = spark.createDataFrame([(*r, n, i) for n, rows in FILES.items() for i, r in enumerate(rows)], feed_row_schema(VISITOR))
    files = spark.createDataFrame([("visitor", n, dt.datetime(2024, 1, i + 1)) for i, n in enumerate(FILES)], "feed string, file_name string, landed_at timestamp_ntz")
    before, seen, kept = spark.createDataFrame([], VISITOR.stored_schema), [], rollback.visitor_kept_by_file
    monkeypatch.setattr(rollback, "DEFAULT_BROADCAST_ROWS", few)
    monkeypatch.setattr(rollback, "visitor_kept_by_file", lambda rows: seen.append(rows) or kept(rows))
    table = undo_visitor_file(Warehouse(spark, scratch), "day1.csv", feed, files, before)
    assert [(r["email"], r["vistas_totales"]) for r in table.collect()] == [("u@example.com", 2)]
    assert {r["email"] for rows in seen for r in rows.collect()} == validated


def _at(hour, minute=0, day=1):
    return dt.datetime(2025, 1, day, hour, minute)


def _hit(hit_id, email, hit_ts, received_ts):
    return (hit_id, email, hit_ts, received_ts, "page_view", "/", None, None, None)


def _land_hits(spark, landing, i, rows):
    spark.createDataFrame(rows, HIT_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"s{i}"))


def _windows(frame):
    return {r["window_start"]: (r["hits"], r["emails"], r["late"]) for r in frame.collect()}


def test_hourly_windows_close_once_a_later_arrival_is_seen(spark, scratch):
    landing, cp = os.path.join(scratch, "hits"), os.path.join(scratch, "cp")
    store = HitStore(spark, os.path.join(scratch, "store"))
    # Made-up hits: a re-delivered copy, one without an address, one that arrives in the last moment.
    a = _hit(1, "a@x.com", _at(10, 5), _at(10, 6))
    _land_hits(spark, landing, 0, [a, a, _hit(2, "b@x.com", _at(10, 50), _at(13)), _hit(3, None, _at(10, 55), _at(11)), _hit(4, "a@x.com", _at(12, 1), _at(12, 2))])
    assert _windows(run_hourly_windows(store, landing, cp)) == {_at(10): (3, 2, 0), _at(12): (1, 1, 0)}
    assert _windows(store.emitted_windows()) == {}
    _land_hits(spark, landing, 1, [a, _hit(5, "c@x.com", _at(10, 30), _at(13, 30)), _hit(6, "c@x.com", _at(12, 30), _at(14, 59))])
    run_hourly_windows(store, landing, cp)
    assert _windows(store.emitted_windows()) == {_at(10): (3, 2, 1)}
    # The next arrival is in another window and closes the one at 12.
    _land_hits(spark, landing, 2, [_hit(7, "d@x.com", _at(16), _at(16, 1))])
    assert _windows(run_hourly_windows(store, landing, cp)) == {_at(10): (3, 2, 1), _at(12): (2, 2, 0), _at(16): (1, 1, 0)}
    assert _windows(store.emitted_windows()) == {_at(10): (3, 2, 1), _at(12): (2, 2, 0)}


def test_a_first_batch_is_read_once_and_the_commits_once_per_batch(spark, scratch, monkeypatch):
    landing, cp = os.path.join(scratch, "hits"), os.path.join(scratch, "cp")
    store, reads, collect = HitStore(spark, os.path.join(scratch, "store")), [], type(spark.range(1)).collect
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda frame: reads.append(frame.columns) or collect(frame))
    _land_hits(spark, landing, 0, [])  # an empty file commits nothing
    run_dedup(store, landing, cp)
    assert reads == []
    commits, arrivals = ["batch", "run", "latest", "first", "level"], ["day", "latest"]
    for i, expected in enumerate([[commits], [commits, arrivals, commits]], 1):
        # Made-up hits: the second file repeats the one of the first.
        _land_hits(spark, landing, i, [_hit(j, "a@x.com", _at(10 + j), _at(10 + j, 1)) for j in range(i)])
        found = run_dedup(store, landing, cp)
        assert reads == expected
        assert sorted(r["hit_id"] for r in found.collect()) == list(range(i))
        assert store.commits()[-1]["latest"] == _at(9 + i, 1)
        reads.clear()


def test_counts_are_looked_through_once_for_windows_to_emit_again(spark, scratch, monkeypatch):
    landing, cp = os.path.join(scratch, "hits"), os.path.join(scratch, "cp")
    store, reads, collect = HitStore(spark, os.path.join(scratch, "store")), [], type(spark.range(1)).collect
    # Made-up hits: the last file has one for a window closed days ago and none for its neighbour.
    _land_hits(spark, landing, 0, [_hit(1, "a@x.com", _at(10), _at(10, 1)), _hit(2, "a@x.com", _at(11), _at(11, 1)), _hit(3, "a@x.com", _at(20), _at(20, 1))])
    _land_hits(spark, landing, 1, [_hit(4, "a@x.com", _at(9, day=3), _at(9, 1, day=3))])
    _land_hits(spark, landing, 2, [_hit(5, "b@x.com", _at(10, 5), _at(10, 6)), _hit(6, "b@x.com", _at(10, day=4), _at(10, day=4))])
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda frame: reads.append(frame.columns) or collect(frame))
    got = run_hourly_windows(store, landing, cp, files_per_trigger=1)
    assert reads.count(["window_start"]) == 2 and ["day"] not in reads  # none for the first batch
    assert _windows(got) == {_at(10): (2, 2, 0), _at(11): (1, 1, 0), _at(20): (1, 1, 0), _at(9, day=3): (1, 1, 0), _at(10, day=4): (1, 1, 0)}
    runs = [c["run"] for c in store.commits()]
    emitted = [sorted(r["window_start"] for r in store.read("windows", WINDOW_SCHEMA, [run]).collect()) for run in runs]
    assert emitted == [[_at(10), _at(11)], [_at(20)], [_at(10), _at(9, day=3)]]


def test_hits_of_a_file_that_lands_days_late_count(spark, scratch):
    landing, cp = os.path.join(scratch, "hits"), os.path.join(scratch, "cp")
    windows, hits = (HitStore(spark, os.path.join(scratch, n)) for n in ("windows", "hits-store"))
    _land_hits(spark, landing, 0, [_hit(1, "a@x.com", _at(10), _at(10, 1))])
    _land_hits(spark, landing, 1, [_hit(2, "a@x.com", _at(10, day=5), _at(10, 1, day=5))])
    _land_hits(spark, landing, 2, [_hit(1, "a@x.com", _at(10), _at(10, 1)), _hit(3, "b@x.com", _at(10, 2), _at(10, 3))])
    got = run_hourly_windows(windows, landing, cp, files_per_trigger=1)
    assert _windows(got) == {_at(10): (2, 2, 0), _at(10, day=5): (1, 1, 0)}
    once = run_dedup(hits, landing, os.path.join(scratch, "cp2"), files_per_trigger=1)
    assert sorted(r["hit_id"] for r in once.collect()) == [1, 2, 3]


def test_merged_batches_give_the_same_hits_and_windows(spark, scratch):
    landing = os.path.join(scratch, "hits")
    for i in range(7):  # made-up hits: each file repeats one of the first file, and one arrives late for the first window
        new = [_hit(10 * i + j, f"u{j}@x.com", _at(10 + i, 1), _at(10 + i, 2)) for j in range(3)]
        _land_hits(spark, landing, i, [*new, _hit(0, "u0@x.com", _at(10, 1), _at(10, 2)), _hit(10 * i + 5, None, _at(10, 3), _at(10 + i, 4))])
    found = []
    for merge_after in (2, 100):
        store = HitStore(spark, os.path.join(scratch, f"store{merge_after}"))
        got = _windows(run_hourly_windows(store, landing, os.path.join(scratch, f"cp{merge_after}"), 1, merge_after))
        found.append((got, _windows(store.emitted_windows()), sorted(r["hit_id"] for r in store.hits().collect())))
        assert len(store.commits()) == (3 if merge_after == 2 else 7)  # four, two and one batch
        assert len(store.unused_runs()) == (8 if merge_after == 2 else 0)
    assert found[0] == found[1]
    assert found[0][0][_at(10)] == (3 + 3, 3, 4)  # the window takes arrivals until 13:00
    assert len(found[0][2]) == 7 * 4


class _CrashingHitStore(HitStore):
    """Fails at one batch, right before or right after its commit, as a lost driver would."""

    def __init__(self, spark, root, committed):
        super().__init__(spark, root)
        self.committed = committed

    def commit(self, batch, run, latest):
        if batch == 0 or self.committed:
            super().commit(batch, run, latest)
        if batch == 1:
            raise RuntimeError("made-up failure around the commit")


@pytest.mark.parametrize("committed", [False, True])
def test_a_restart_on_other_partitions_counts_each_hit_once(spark, scratch, committed):
    landing, cp, root = (os.path.join(scratch, n) for n in ("hits", "cp", "store"))
    for i in range(3):
        _land_hits(spark, landing, i, [_hit(100 * i + j, f"u{j}@x.com", _at(10 + i, 1), _at(10 + i, 2)) for j in range(20)])
    with pytest.raises(Exception):
        run_hourly_windows(_CrashingHitStore(spark, root, committed), landing, cp, files_per_trigger=1)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = _windows(run_hourly_windows(HitStore(spark, root), landing, cp, files_per_trigger=1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert got == {_at(10 + i): (20, 20, 0) for i in range(3)}
