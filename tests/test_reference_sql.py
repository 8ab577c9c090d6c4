"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tidemark.plans import jobs
from tidemark.plans.sql import available, reference_sql


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir), request.param)
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return root, con


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, tables, name):
    root, con = tables
    df = getattr(jobs, name)(spark, root)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    want = con.execute(f"SELECT {cols} FROM ({reference_sql(name)})").fetchall()
    assert _rows(df.collect()) == _rows(want)


ZONE_SENSITIVE = ["late_landings", "load_latency", "load_run_notifications", "late_arrival_report", "late_hits_by_source", "visits_from_hits", "pending_file_loads"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_session_zone(spark, tables, name):
    root, con = tables
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = getattr(jobs, name)(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = getattr(jobs, name)(spark, root)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    want = con.execute(f"SELECT {cols} FROM ({reference_sql(name)})").fetchall()
    assert _rows(rows) == _rows(want)
