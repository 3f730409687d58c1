"""Every job that ships a DuckDB statement returns exactly its rows."""

import os

import pytest

from chatdigest import plans
from chatdigest.plans import history, requests, service, streams, tracking, usage

from .conftest import data_dir
from .rows import diff, duck_connection, duck_rows, spark_rows

JOBS = {}
for module in (history, requests, usage, service, streams, tracking):
    for name in plans.check_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


_DUCK = {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_check_sql(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    if path not in _DUCK:
        _DUCK[path] = duck_connection(path)
    columns, actual = spark_rows(JOBS[name](spark, path))
    expected = duck_rows(_DUCK[path], plans.check_sql(name), columns)
    assert actual == expected, diff(expected, actual)
