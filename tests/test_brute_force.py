"""Jobs without reference SQL, checked against plain-Python versions on the small tables."""

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidemark.contracts import STATISTICS, VISITOR
from tidemark.plans import jobs

ROOTS = ["sf0.001", "odd"]


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=ROOTS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _split(line):
    """Fields by the landing rules: quoted fields run to their closing quote; doubled quotes are one."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                fields.append("".join(buf))
                i = j + 1
            else:  # no proper closing quote: the text runs to the next comma as it is
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append("")
            return fields


def _parse(root, contract):
    lines = _table(root, "landed_lines")
    feed_of = {r["file_name"]: r["feed"] for r in _table(root, "feed_files")}
    by_file = defaultdict(dict)
    for r in lines:
        by_file[r["file_name"]][r["line_no"]] = r["line"]
    out = {}
    for f, ls in by_file.items():
        if feed_of.get(f) != contract.name or 1 not in ls:
            continue
        header = ls[1][:-1] if ls[1].endswith("\r") else ls[1]
        header = header[1:] if header.startswith("﻿") else header
        names = header.split(",")
        pos = {}
        for i, nm in enumerate(names):
            c = contract.header_name(nm) if nm.lower() == nm.lower() else None
            c = nm.lower() if nm.lower() in contract.columns else contract.aliases.get(nm.lower())
            if c and c not in pos:
                pos[c] = i
        for no, text in ls.items():
            if no < 2:
                continue
            text = text[:-1] if text.endswith("\r") else text
            if text == "":
                continue
            fields = _split(text)
            ok = len(fields) == len(names)
            vals = [(fields[pos[c]] or None) if ok and c in pos else None for c in contract.columns]
            out[(f, no)] = ("ok" if ok else "corrupt", *vals)
    return out


@pytest.mark.parametrize("contract", [VISITOR, STATISTICS], ids=["visitor", "statistics"])
def test_landed_parse(spark, root, contract):
    job = jobs.landed_visitor_parse if contract is VISITOR else jobs.landed_statistics_parse
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in job(spark, root).collect()}
    assert got == _parse(root, contract)


def test_shared_ip_clusters(spark, root):
    hits = _table(root, "site_hits")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = defaultdict(list)
    for h in hits:
        if h["email"] is not None:
            parent.setdefault(h["email"], h["email"])
            if h["ip"] is not None:
                by_ip[h["ip"]].append(h["email"])
    for emails in by_ip.values():
        for e in emails[1:]:
            a, b = find(emails[0]), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for e in parent:
        members[find(e)].append(e)
    want = {}
    for group in members.values():
        for e in group:
            want[e] = (min(group), len(group))
    got = {r["email"]: (r["cluster"], r["size"]) for r in jobs.shared_ip_clusters(spark, root).collect()}
    assert got == want


def test_shared_ip_clusters_on_long_chains(spark):
    from tidemark.operators.hits import shared_ip_clusters
    from tidemark.streaming.hits import HIT_SCHEMA

    # Made-up hits: a chain of 40 addresses, each sharing one IP with the next,
    # numbered so the smallest address sits at one end; a second, reversed
    # chain; a lone address; and an anonymous hit and one without an IP.
    rows = []
    for i in range(40):
        for ip in (f"10.0.0.{i}", f"10.0.0.{i + 1}"):
            rows.append((len(rows), f"a{i:02d}@example.com", None, None, "page_view", "/", ip, None, None))
    for i in range(25):
        for ip in (f"10.1.0.{i}", f"10.1.0.{i + 1}"):
            rows.append((len(rows), f"b{24 - i:02d}@example.com", None, None, "page_view", "/", ip, None, None))
    rows.append((len(rows), "solo@example.com", None, None, "page_view", "/", "10.2.0.1", None, None))
    rows.append((len(rows), None, None, None, "page_view", "/", "10.0.0.5", None, None))
    rows.append((len(rows), "noip@example.com", None, None, "page_view", "/", None, None, None))
    got = {r["email"]: (r["cluster"], r["size"]) for r in shared_ip_clusters(spark.createDataFrame(rows, HIT_SCHEMA)).collect()}
    want = {f"a{i:02d}@example.com": ("a00@example.com", 40) for i in range(40)}
    want.update({f"b{i:02d}@example.com": ("b00@example.com", 25) for i in range(25)})
    want.update({"solo@example.com": ("solo@example.com", 1), "noip@example.com": ("noip@example.com", 1)})
    assert got == want


def test_daily_unique_visitors_within_error(spark, root):
    hits = _table(root, "site_hits")
    ids, emails = defaultdict(set), defaultdict(set)
    for h in hits:
        d = h["hit_ts"].date()
        ids[d].add(h["hit_id"])
        if h["email"] is not None:
            emails[d].add(h["email"])
    got = {r["day"]: (r["hits"], r["visitors"]) for r in jobs.daily_unique_visitors_approx(spark, root).collect()}
    assert set(got) == set(ids)
    for d, (n_hits, approx) in got.items():
        assert n_hits == len(ids[d])
        assert abs(approx - len(emails[d])) <= 0.05 * len(emails[d])


def test_open_delay_quantiles_within_rank_error(spark, root):
    import duckdb

    from tidemark.plans.sql import reference_sql

    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    frag = reference_sql("statistics_initial_load").split("SELECT * FROM sk")[0]
    rows = con.execute(
        frag + " SELECT jyv, date_diff('minute', se.ts, so.ts) FROM sr "
        "JOIN dn se ON se.raw IS NOT DISTINCT FROM sr.fecha_envio JOIN dn so ON so.raw IS NOT DISTINCT FROM sr.fecha_open "
        "WHERE pre_reason IS NULL AND se.ts IS NOT NULL AND so.ts IS NOT NULL AND so.ts >= se.ts"
    ).fetchall()
    delays = defaultdict(list)
    for jyv, d in rows:
        delays[jyv].append(d)
    got = {r["jyv"]: r for r in jobs.open_delay_quantiles(spark, root).collect()}
    assert set(got) == set(delays)
    for jyv, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[jyv]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[jyv][col]
            lo = sum(1 for x in ds if x < v)
            hi = sum(1 for x in ds if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_error_text_documents(spark, root):
    rows = jobs.error_text_documents(spark, root).collect()
    strict = [r for r in jobs.strict_visitor_split(spark, root).collect() if not r["accepted"]]
    assert len(rows) == len(strict)
    assert len({r["id"] for r in rows}) == len(rows)
    feed = {(r["source_file"], r["line_no"]): r for r in _table(root, "visit_feed")}
    for r in rows:
        src = feed[(r["source_file"], r["line_no"])]
        text = " | ".join(src[c] or "" for c in VISITOR.columns)
        assert r["text"] == text
        assert json.loads(r["document"]) == {"id": r["id"], "payload": {"text": text}}


def test_error_log_append(spark, root):
    existing = {r["id"]: r["malformacion"] for r in _table(root, "error_log")}
    out = jobs.error_log_append(spark, root).collect()
    rejects = jobs.visitor_rejects(spark, root).count() + jobs.statistics_rejects(spark, root).count()
    assert len(out) == len(existing) + rejects
    ids = [r["id"] for r in out]
    assert len(set(ids)) == len(ids)
    top = max(existing)
    new = [r for r in out if r["id"] not in existing]
    assert len(new) == rejects and all(r["id"] > top for r in new)
    assert all(existing[r["id"]] == r["malformacion"] for r in out if r["id"] in existing)


@pytest.mark.parametrize("contract", [VISITOR, STATISTICS], ids=["visitor", "statistics"])
def test_landed_load_is_the_daily_load_of_parsed_rows(spark, root, contract):
    """Landed files parsed in Python, then loaded by the reference SQL of the daily load."""
    import duckdb
    import pandas as pd

    from tidemark.plans.sql import reference_sql

    parsed = _parse(root, contract)
    feed_rows = [dict(zip(contract.columns, vals[1:]), source_file=f, line_no=n)
                 for (f, n), vals in parsed.items() if vals[0] == "ok"]
    feed = pd.DataFrame(feed_rows, columns=[*contract.columns, "source_file", "line_no"]).astype(
        {c: "object" for c in contract.columns} | {"source_file": "object", "line_no": "int64"})
    con = duckdb.connect()
    store = "visitor_store" if contract is VISITOR else "mail_store"
    con.execute(f"CREATE VIEW {store} AS SELECT * FROM read_parquet('{os.path.join(root, store + '.parquet')}')")
    con.register("parsed_feed", feed)
    feed_name = "visit_feed" if contract is VISITOR else "mail_feed"
    other = "mail_feed" if contract is VISITOR else "visit_feed"
    con.execute(f"CREATE VIEW {feed_name} AS SELECT * FROM parsed_feed")
    # The shared date fragment reads both feeds; the other one is empty here.
    con.execute(f"CREATE VIEW {other} AS SELECT * FROM read_parquet('{os.path.join(root, other + '.parquet')}') LIMIT 0")
    name = "visitor_daily_load" if contract is VISITOR else "statistics_daily_load"
    want = con.execute(reference_sql(name)).fetchall()
    job = jobs.landed_visitor_load if contract is VISITOR else jobs.landed_statistics_load
    got = [tuple(r) for r in job(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
