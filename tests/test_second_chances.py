"""Address repair and the replay of quarantined rows, against plain-Python versions."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tidemark.contracts import CONTRACTS
from tidemark.operators import repair
from tidemark.operators.repair import maybe_in, one_edit_apart
from tidemark.plans import jobs
from tidemark.plans.replay import replay_errors
from tidemark.plans.warehouse import Warehouse


def _one_edit(text):
    """All patterns that one insertion, deletion or replacement leads to; None stands for any character."""
    for i in range(len(text) + 1):
        yield (*text[:i], None, *text[i:])
        if i < len(text):
            yield (*text[:i], *text[i + 1 :])
            yield (*text[:i], None, *text[i + 1 :])


def _near(a, b):
    return a != b and any(len(p) == len(b) and all(x in (None, y) for x, y in zip(p, b)) for p in _one_edit(a))


def test_one_edit_apart(spark):
    left = ["ana.ruiz.example.org", "", "aab", "ab", "ñu@x.es", "😀a", "abcd", "x" * 300, "ba"]
    right = ["ana.ruiz@example.org", "a", "ab", "aaab", "nu@x.es", "😀b", "acbd", "x" * 301, "aabb", "ñuu@x.es"]
    got = one_edit_apart(spark.createDataFrame([(x,) for x in left], "l string"), spark.createDataFrame([(x,) for x in right], "r string"))
    assert sorted(map(tuple, got.collect())) == sorted((a, b) for a in left for b in right if _near(a, b))


def test_many_keys_thin_out_the_other_side_and_lose_no_pair(spark, monkeypatch):
    keys = spark.range(40_000).selectExpr("id", "xxhash64(id) AS key")
    kept = {r["id"] for r in maybe_in(keys, keys.where("id < 5000").select("key")).collect()}
    assert kept >= set(range(5000)) and len(kept) < 5200
    monkeypatch.setattr(repair, "DEFAULT_BROADCAST_ROWS", 0)
    test_one_edit_apart(spark)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rejected_address_repair(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    valid = {r["email"]: r["valid"] for r in jobs.email_validity(spark, root).collect()}
    emails = lambda name: pq.read_table(os.path.join(root, f"{name}.parquet"), columns=["email"])["email"].to_pylist()
    feed, stored = emails("visit_feed") + emails("mail_feed"), {e for e in emails("visitor_store") + emails("mail_store") if e.count("@") == 1}
    by_length = {}
    for s in stored:
        by_length.setdefault(len(s), []).append(s)
    want = set()
    for r in {e for e in feed if e is not None and not valid[e]}:
        want |= {(r, s, feed.count(r)) for n in (-1, 0, 1) for s in by_length.get(len(r) + n, []) if _near(r, s)}
    got = list(map(tuple, jobs.rejected_address_repair(spark, root).collect()))
    assert sorted(got) == sorted(want)


def _document(i, feed, **values):
    columns = {c: None for c in CONTRACTS[feed].columns} | values
    return json.dumps({"uuid": f"made-up-{i}", "payload": columns})


def test_replay_outcomes_of_made_up_documents(spark, scratch):
    visit = lambda i, email, last="01/02/2025 10:00", **v: _document(i, "visitor", email=email, fecha_primera_vista="1/1/2025 9:00", fecha_ultima_vista=last, **v)
    mail = lambda i, email, **v: _document(i, "statistics", email=email, fecha_open="2/1/2025 9:00", **v)
    log = {
        1: (visit(1, "new@x.es", vistas_totales=7), "recovered"),
        2: (visit(2, "new@x.es", vistas_totales=7), "copy"),
        3: (visit(3, "old@x.es"), "stored"),
        4: (visit(4, "no-address"), "rejected"),
        5: (visit(5, "twice@x.es", "01/03/2025 10:00"), "recovered"),
        6: (visit(6, "twice@x.es"), "duplicate"),
        7: (mail(7, "old@x.es", opens=3, badmail=True), "recovered"),
        8: (mail(8, "mail@x.es", opens=1.50), "rejected"),
        9: ('{"id": 4, "payload": {"text": "a@x.es | b"}}', "unreadable"),
        10: (None, "unreadable"),
        11: ("not json", "unreadable"),
        12: ('{"uuid": "made-up", "payload": {"email": "few@x.es", "fecha_open": "2/1/2025 9:00"}}', "recovered"),
    }
    wh = Warehouse(spark, scratch)
    stored = spark.createDataFrame([("old@x.es", None, None, 1, 1, 1)], CONTRACTS["visitor"].stored_schema)
    stored.write.parquet(f"{scratch}/before")
    spark.createDataFrame([(i, d) for i, (d, _) in log.items()], "id long, malformacion string").write.parquet(f"{scratch}/log")
    wh.register_many({"visitor": f"{scratch}/before", "errors": f"{scratch}/log"})
    got = {r["id"]: r["outcome"] for r in replay_errors(wh).collect()}
    assert got == {i: outcome for i, (_, outcome) in log.items()}

    def table(name):
        return {r["email"]: r for r in wh.table(name, CONTRACTS[name].stored_schema).collect()}

    assert set(table("visitor")) == {"old@x.es", "new@x.es", "twice@x.es"} and set(table("statistics")) == {"old@x.es", "few@x.es"}
    assert table("visitor")["new@x.es"]["vistas_totales"] == 7 and table("visitor")["twice@x.es"]["fecha_ultima_vista"] == "01/03/2025 10:00"
    assert table("visitor")["old@x.es"]["vistas_totales"] == 1 and table("statistics")["old@x.es"]["opens"] == 3
    again = {r["id"]: r["outcome"] for r in replay_errors(Warehouse(spark, scratch)).collect()}
    assert again == {i: "stored" if outcome == "recovered" else outcome for i, outcome in got.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replay_of_the_stored_log(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    got = {r["id"]: r for r in jobs.error_log_replay(spark, root).collect()}
    parsed = {r["id"]: r for r in jobs.error_log_parse(spark, root).collect()}
    copies = {i for r in jobs.duplicate_error_documents(spark, root).collect() for i in r["ids"] if i != r["first_id"]}
    assert set(got) == set(parsed) and all(got[i]["email"] == r["email"] and got[i]["feed"] == r["feed"] for i, r in parsed.items())
    assert {i for i, r in got.items() if r["outcome"] == "unreadable"} == {i for i, r in parsed.items() if r["feed"] is None}
    assert {i for i, r in got.items() if r["outcome"] == "copy"} == {i for i in copies if parsed[i]["feed"]}
    for feed, store in (("visitor", "visitor_store"), ("statistics", "mail_store")):
        stored = set(pq.read_table(os.path.join(root, f"{store}.parquet"), columns=["email"])["email"].to_pylist())
        kept = [r for r in got.values() if r["feed"] == feed and r["outcome"] in ("stored", "recovered")]
        assert len({r["email"] for r in kept}) == len(kept)
        assert all((r["email"] in stored) == (r["outcome"] == "stored") for r in kept)
        assert {r["email"] for r in got.values() if r["feed"] == feed and r["outcome"] == "duplicate"} <= {r["email"] for r in kept}
