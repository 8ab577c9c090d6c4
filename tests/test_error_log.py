"""Parsing, grouping and deduplicating stored error documents."""

from tidemark.operators.quarantine import dedupe_error_log, duplicate_documents, parse_error_log

# Made-up error documents, including a rerun copy with reordered keys.
DOCS = [
    (1, '{"uuid": "u1", "payload": {"email": "a@x.com", "fecha_primera_vista": "01/01/2024 10:00"}}'),
    (2, '{"uuid": "u2", "payload": {"fecha_primera_vista": "01/01/2024 10:00", "email": "a@x.com"}}'),
    (3, '{"id": 7, "payload": {"text": "b@x.com | 2025-01-01 00:00 | n/a"}}'),
    (4, None),
    (5, '{"uuid": "u5", "payload": {"email": null, "fecha_open": "-", "badmail": true}}'),
    (6, '{"uuid": "u6", "payload": {"email": null, "fecha_open": "-", "badmail": "true"}}'),
    (7, "not json"),
]


def test_parse_shapes(spark):
    log = spark.createDataFrame(DOCS, "id long, malformacion string")
    got = {r["id"]: r for r in parse_error_log(log).collect()}
    assert [got[i]["shape"] for i in range(1, 8)] == ["uuid", "uuid", "text", "invalid", "uuid", "uuid", "invalid"]
    assert got[1]["feed"] == "visitor" and got[5]["feed"] == "statistics" and got[3]["feed"] is None
    assert got[3]["email"] == "b@x.com" and got[5]["email"] is None and got[1]["uuid"] == "u1"


def test_duplicates_and_dedupe(spark):
    log = spark.createDataFrame(DOCS, "id long, malformacion string")
    parsed = parse_error_log(log)
    dups = [tuple(r) for r in duplicate_documents(parsed).collect()]
    assert dups == [(1, 2, [1, 2])]
    assert sorted(r["id"] for r in dedupe_error_log(parsed).collect()) == [1, 3, 4, 5, 6, 7]
