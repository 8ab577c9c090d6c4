"""Busiest windows of made-up hits against a plain version that tries every window."""

import datetime as dt
import random

from tidemark.operators.bursts import busiest_windows

START = dt.datetime(2025, 3, 30, 0, 59, 30)
SCHEMA = "hit_id long, ip string, hit_ts timestamp_ntz"


def plain(rows, seconds):
    by_ip = {}
    for _, ip, ts in set(rows):
        if ip is not None:
            by_ip.setdefault(ip, []).append(ts)
    out = set()
    for ip, times in by_ip.items():
        within = {t: sum(t <= u <= t + dt.timedelta(seconds=seconds) for u in times) for t in times}
        most = max(within.values())
        out.add((ip, len(times), most, min(t for t in times if within[t] == most)))
    return out


def test_every_window_is_tried(spark):
    rng = random.Random(3)
    rows = [(k, rng.choice(["a", "a", "a", "b", "c", None]), START + dt.timedelta(microseconds=rng.randrange(600_000_000))) for k in range(800)]
    rows += [(1000 + k, "edge", START + dt.timedelta(seconds=30 * k)) for k in range(5)]  # exactly at the window's end
    rows += [(2000, "far", START), (2001, "far", START + dt.timedelta(seconds=60, microseconds=1)), (2002, "twice", START), (2003, "twice", START)]
    rows += rows[:50]  # delivered again
    hits = spark.createDataFrame(rows, SCHEMA)
    for seconds in (7, 60):
        assert {tuple(r) for r in busiest_windows(hits, "ip", seconds).collect()} == plain(rows, seconds)


def test_no_hits(spark):
    assert busiest_windows(spark.createDataFrame([], SCHEMA), "ip").collect() == []
