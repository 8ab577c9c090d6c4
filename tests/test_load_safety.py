"""Loads that meet damaged files, repeated deliveries, long fields and full counters. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.contracts import VISITOR
from tidemark.plans.daily import scheduled_run
from tidemark.plans.loads import run_landed_load, run_visitor_load
from tidemark.plans.warehouse import Warehouse
from tidemark.streaming.ingest import feed_row_schema

DAY = "02/01/2024 10:00"
FILES = "landing_id long, file_name string, feed string, run_date date, landed_at timestamp_ntz, byte_size long"
RUNS = "run_id long, landing_id long, started_at timestamp_ntz, finished_at timestamp_ntz, status string, rows_read long"


def feed(spark, file, *emails, count="1"):
    rows = [(e, DAY, DAY, count, count, count, file, i + 2) for i, e in enumerate(emails)]
    return spark.createDataFrame(rows, feed_row_schema(VISITOR))


def counters(wh):
    return {r["email"]: r["vistas_totales"] for r in wh.table("visitor", VISITOR.stored_schema).collect()}


def landed(spark, files):
    header = ",".join(VISITOR.columns)
    lines = [(name, i + 1, line) for name, rows in files.items() for i, line in enumerate([header, *rows])]
    return spark.createDataFrame(lines, "file_name string, line_no long, line string")


def test_a_damaged_ledger_stops_the_load(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    run_visitor_load(wh, feed(spark, "a", "a@example.com"))
    for name in os.listdir(tmp_path / "ledger"):
        if name.endswith(".parquet"):
            (tmp_path / "ledger" / name).write_bytes(b"not a table")
            (tmp_path / "ledger" / f".{name}.crc").unlink(missing_ok=True)
    before = sorted(p.name for p in (tmp_path / "tables" / "visitor").iterdir())
    with pytest.raises(Exception):
        run_visitor_load(Warehouse(spark, str(tmp_path)), feed(spark, "b", "b@example.com"))
    assert sorted(p.name for p in (tmp_path / "tables" / "visitor").iterdir()) == before


def test_each_file_is_applied_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert run_visitor_load(wh, feed(spark, "a", "a@example.com", "b@example.com")).applied
    assert not run_visitor_load(wh, feed(spark, "a", "a@example.com")).applied
    both = feed(spark, "a", "a@example.com").union(feed(spark, "b", "b@example.com", "c@example.com"))
    assert run_visitor_load(wh, both).applied
    assert counters(wh) == {"a@example.com": 1, "b@example.com": 2, "c@example.com": 1}
    assert run_visitor_load(wh, feed(spark, "c", "b@example.com")).applied
    after = {"a@example.com": 1, "b@example.com": 3, "c@example.com": 1}
    assert counters(wh) == after
    wh.compact("visitor", VISITOR.stored_schema)
    assert counters(wh) == after and len(wh.table_paths("visitor")) == 1


def test_a_load_writes_only_changed_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    run_visitor_load(wh, feed(spark, "a", *(f"u{i}@example.com" for i in range(50))))
    run_visitor_load(wh, feed(spark, "b", "u1@example.com", "new@example.com"))
    assert spark.read.parquet(wh.table_paths("visitor")[-1]).count() == 2
    assert len(counters(wh)) == 51


def test_a_full_counter_stays_full(spark, scratch):
    wh = Warehouse(spark, scratch)
    run_visitor_load(wh, feed(spark, "a", "a@example.com", count=str(2**63 - 1)))
    run_visitor_load(wh, feed(spark, "b", "a@example.com"))
    assert counters(wh) == {"a@example.com": 2**63 - 1}


def test_scheduled_runs_take_each_file_once_and_log_broken_lines(spark, scratch):
    wh = Warehouse(spark, scratch)
    day = dt.datetime(2024, 1, 2)
    files = spark.createDataFrame([(1, "a.csv", "visitor", day.date(), day, 1), (2, "b.csv", "visitor", day.date(), day + dt.timedelta(days=1), 1)], FILES)
    runs = spark.createDataFrame([], RUNS)
    first = {"a.csv": [f"a@example.com,{DAY},{DAY},1,1,1", "only,two"]}
    states = scheduled_run(wh, landed(spark, first), files, runs, day + dt.timedelta(hours=12)).collect()
    assert {(r["feed"], r["files"], r["read"], r["status"]) for r in states} == {("visitor", 1, 1, "SUCCEEDED"), ("statistics", 0, 0, "SUCCEEDED")}
    second = {**first, "b.csv": [f"a@example.com,{DAY},{DAY},1,1,1"]}
    scheduled_run(wh, landed(spark, second), files, runs, day + dt.timedelta(hours=36))
    assert counters(wh) == {"a@example.com": 2}
    log = wh.error_log().where(F.col("malformacion").contains("only,two")).collect()
    assert len(log) == 1 and '"file_name":"a.csv","line_no":3' in log[0]["malformacion"]


def test_landed_lines_that_cannot_be_split_are_logged(spark, scratch):
    wh = Warehouse(spark, scratch)
    files = spark.createDataFrame([("a.csv", "visitor")], "file_name string, feed string")
    run_landed_load(wh, landed(spark, {"a.csv": ["junk", f"a@example.com,{DAY},{DAY},1,1,1"]}), files, VISITOR)
    assert counters(wh) == {"a@example.com": 1} and wh.error_log().count() == 1
