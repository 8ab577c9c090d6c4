"""Visits around midnight and over several days, and how often the hits are shuffled."""

import datetime as dt

from tidemark.operators.hits import visit_sessions

SCHEMA = "hit_id long, email string, hit_ts timestamp_ntz, page string"


def _visits(spark, rows):
    hits = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    got = visit_sessions(hits.union(hits.where("hit_id % 2 = 0"))).collect()  # every other hit comes twice
    return sorted((r["email"], r["session_start"], r["session_end"], r["hits"], r["pages"]) for r in got)


def test_visits_go_on_past_midnight(spark):
    # Made-up hits.
    late, early, next_noon = dt.datetime(2025, 3, 1, 23, 40), dt.datetime(2025, 3, 2, 0, 10), dt.datetime(2025, 3, 2, 12)
    second = dt.timedelta(seconds=1)
    rows = [
        ("a", late - dt.timedelta(minutes=20), "/x"), ("a", late, "/y"), ("a", early, "/x"), ("a", next_noon, None),
        ("b", late, "/x"), ("b", early + second, "/x"),
        ("A", early, "/x"), (None, early, "/x"), ("a", None, "/x"),
    ]
    assert _visits(spark, rows) == [
        ("A", early, early, 1, 1),
        ("a", late - dt.timedelta(minutes=20), early, 3, 2), ("a", next_noon, next_noon, 1, 0),
        ("b", late, late, 1, 1), ("b", early + second, early + second, 1, 1),
    ]


def test_a_visit_can_last_for_days(spark):
    start, step = dt.datetime(2025, 3, 1, 22, 5), dt.timedelta(minutes=30)
    times = [start + i * step for i in range(150)]
    rows = [("a", t, f"/{i % 7}") for i, t in enumerate(times)] + [("a", times[-1] + 2 * step, "/0")]
    assert _visits(spark, rows) == [("a", start, times[-1], 150, 7), ("a", times[-1] + 2 * step, times[-1] + 2 * step, 1, 1)]


def test_hits_are_shuffled_once_before_they_are_kept(spark, monkeypatch):
    hits = spark.createDataFrame([(1, "a", dt.datetime(2025, 3, 1), "/")], SCHEMA)
    plans, kept = [], type(hits).checkpoint
    monkeypatch.setattr(type(hits), "checkpoint", lambda frame: plans.append(frame._jdf.queryExecution().executedPlan().toString()) or kept(frame))
    visit_sessions(hits)
    assert [plan.count("Exchange ") for plan in plans] == [1]
