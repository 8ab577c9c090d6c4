"""Rolling visitor counts, erased addresses and undone files, against plain-Python versions."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.contracts import VISITOR
from tidemark.operators.history import file_order, visitor_versions
from tidemark.operators.uniques import add_daily_visitors, rolling_visitors
from tidemark.plans import jobs
from tidemark.plans.batches import visitor_kept_by_file
from tidemark.plans.erasure import erase_address
from tidemark.plans.rollback import undo_visitor_file
from tidemark.plans.warehouse import Warehouse
from tidemark.sources import read_table, table_path


def _seen(hits):
    days = defaultdict(set)
    for h in hits:
        days[h["hit_ts"].date()].add(h["email"])
    return {
        day: tuple(len({e for back in range(n) for e in days.get(day - dt.timedelta(back), ()) if e is not None}) for n in (7, 30))
        for day in days
    }


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_rolling_unique_visitors(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    want = _seen(pq.read_table(table_path(root, "site_hits"), columns=["email", "hit_ts"]).to_pylist())
    got = {r["day"]: (r["visitors_7d"], r["visitors_30d"]) for r in jobs.rolling_unique_visitors(spark, root).collect()}
    assert set(got) == set(want)
    assert all(abs(a - b) <= 0.05 * b for day in want for a, b in zip(got[day], want[day]))


def test_late_hits_reach_the_summary_of_their_day(spark, scratch):
    """Made-up hits: a late one, a repeated batch, a day without addresses and a gap of three weeks."""
    at = lambda day, month=1: dt.datetime(2025, month, day, 12)
    batches = [[("a", at(1)), ("b", at(2)), (None, at(20, 2))], [("c", at(1)), ("a", at(25))], [("b", at(2)), (None, at(3))]]
    for batch in batches:
        add_daily_visitors(spark.createDataFrame(batch, "email string, hit_ts timestamp_ntz"), f"{scratch}/days")
    got = {r["day"]: (r["visitors_7d"], r["visitors_30d"]) for r in rolling_visitors(spark, f"{scratch}/days").collect()}
    assert got == _seen([{"email": e, "hit_ts": t} for batch in batches for e, t in batch])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_erased_rows_are_gone(spark, data_dir, scratch, sf):
    root, address = os.path.join(data_dir, sf), "info@example.net"
    tables = {name: read_table(spark, root, name) for name in jobs.ERASABLE}
    files = read_table(spark, root, "feed_files")
    counts = {r["table_name"]: (r["rows_before"], r["rows_erased"]) for r in erase_address(tables, files, address, scratch).collect()}
    left = {name: spark.read.parquet(f"{scratch}/{name}.parquet") for name in tables}
    for name, rows in tables.items():
        before = pq.read_table(table_path(root, name)).to_pylist()
        if "email" in rows.columns:
            want = sum((r["email"] or "").strip(" ").lower() == address for r in before)
        else:
            text = "line" if name == "landed_lines" else "malformacion"
            want = counts[name][1]
            assert 0 < want <= sum(address in (r[text] or "").lower() for r in before)
        assert counts[name] == (len(before), want)
        assert left[name].columns == rows.columns and left[name].exceptAll(rows).isEmpty() and left[name].count() == len(before) - want
    again = erase_address(left, files, address, f"{scratch}/again").collect()
    assert all(r["rows_erased"] == 0 for r in again)


def test_any_file_can_be_undone_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    feed, files, before = (read_table(spark, root, name) for name in ("visit_feed", "feed_files", "visitor_store"))
    current = lambda rows: visitor_versions(visitor_kept_by_file(rows), file_order(files, "visitor"), before).where("is_current").select(*VISITOR.columns)
    current(feed).write.parquet(f"{scratch}/loaded")
    for name in sorted(r["source_file"] for r in feed.select("source_file").distinct().collect())[:2]:
        wh = Warehouse(spark, f"{scratch}/{name}")
        wh.register("visitor", f"{scratch}/loaded")
        want = sorted(map(tuple, current(feed.where(F.col("source_file") != name)).collect()), key=repr)
        for _ in range(2):
            assert sorted(map(tuple, undo_visitor_file(wh, name, feed, files, before).collect()), key=repr) == want
