"""Values and row order of jobs on a small feed."""

import os

import pytest

from tidemark.contracts import VISITOR
from tidemark.plans import jobs
from tidemark.streaming.ingest import feed_row_schema

LARGEST = 2**63 - 1

# Made-up feed rows: two for one address, a role address, a bad one, none, and a file without a date.
VISITS = [
    ("b@x.com", "1/1/2024 9:05", "02/01/2024 10:00", "4", "n/a", "1", "visits_20240102.csv", 2),
    ("b@x.com", "01/01/2024 09:05", "03/01/2024 10:00", "5", "2", "1", "visits_20240103.csv", 2),
    ("info@x.com", "-", "03/01/2024 10:00", "1", "1", "1", "visits_20240103.csv", 3),
    ("nobody", None, None, None, None, None, "visits_20240103.csv", 4),
    (None, None, None, None, None, None, "visits_20240103.csv", 5),
    ("c@X.com", "03/01/2024 11:00", "03/01/2024 11:00", "1", "1", "1", "visits.csv", 2),
]
STORED = [("a@x.com", "01/01/2023 00:00", "01/01/2023 00:00", 1, 1, 1), ("b@x.com", "01/01/2023 00:00", "01/01/2023 00:00", LARGEST, 1, None)]


@pytest.fixture()
def root(spark, scratch):
    spark.createDataFrame(VISITS, feed_row_schema(VISITOR)).write.parquet(os.path.join(scratch, "visit_feed.parquet"))
    spark.createDataFrame(STORED, VISITOR.stored_schema).write.parquet(os.path.join(scratch, "visitor_store.parquet"))
    mails = "email string, source_file string, line_no bigint"
    spark.createDataFrame([("d@y.com", "mail_20240103.csv", 2)], mails).write.parquet(os.path.join(scratch, "mail_feed.parquet"))
    return scratch


def test_audited_rows_carry_their_values_and_source(spark, root):
    rows = {r["email"]: r for r in jobs.audited_visitor_rows(spark, root).collect()}
    assert sorted(rows) == ["b@x.com", "c@X.com", "info@x.com"]
    assert tuple(rows["b@x.com"])[1:8] == ("01/01/2024 09:05", "03/01/2024 10:00", 5, 2, 1, "visits_20240103.csv", 2)
    assert rows["info@x.com"]["fecha_primera_vista"] == "01/01/1000 00:00"
    assert len({(r["run_id"], r["loaded_at"]) for r in rows.values()}) == 1


def test_custom_rules_give_the_first_reason(spark, root):
    rows = jobs.custom_rule_checks(spark, root).collect()
    assert {(r["feed"], r["source_file"], r["line_no"]): (r["domain"], r["reject_reason"]) for r in rows if r["address_ok"]} == {
        ("visitor", "visits_20240102.csv", 2): ("x.com", None),
        ("visitor", "visits_20240103.csv", 2): ("x.com", None),
        ("visitor", "visits_20240103.csv", 3): ("x.com", "placeholder_address"),
        ("visitor", "visits.csv", 2): ("x.com", "undated_file"),
        ("statistics", "mail_20240103.csv", 2): ("y.com", None),
    }
    assert {r["line_no"]: r["reject_reason"] for r in rows if not r["address_ok"]} == {4: "bad_address", 5: "missing_address"}


def test_sorted_load_keeps_its_order_and_a_full_counter(spark, root):
    rows = jobs.visitor_load_sorted(spark, root).collect()
    assert [r["email"] for r in rows] == ["info@x.com", "c@X.com", "b@x.com", "a@x.com"]
    assert rows[2]["vistas_totales"] == LARGEST and rows[2]["vistas_anio_actual"] == 2
