"""Short tables that are part of a query's plan."""

import datetime as dt

import pytest

from tidemark.operators.util import short_table


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [("a", 1, dt.datetime(2024, 3, 10, 2, 30)), (None, 2, None)]])
def test_a_short_table_needs_no_python_workers(spark, capsys, rows):
    table = short_table(spark, rows, "name string, n int, at timestamp_ntz")
    assert [tuple(r) for r in table.collect()] == rows
    assert table.dtypes == [("name", "string"), ("n", "int"), ("at", "timestamp_ntz")]
    table.explain()
    assert "LocalTableScan" in capsys.readouterr().out
