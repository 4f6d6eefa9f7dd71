"""Each job that has reference SQL beside it (a ``<NAME>_SQL`` constant next
to the function ``<name>``) must return the same multiset of rows as DuckDB
running that SQL over the same tables."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import tripstar.plans
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


def _pairs():
    found = []
    for info in pkgutil.iter_modules(tripstar.plans.__path__):
        module = importlib.import_module(f"tripstar.plans.{info.name}")
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, value, id=job.__name__))
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, data_root, tables, job, sql):
    """sf0.01 is a regular table set; odd holds nulls, repeated rows and
    repeated keys."""
    folder = os.path.join(data_root, tables)
    con = duck(folder)
    df = job(spark, folder)
    expected = rows_of_sql(con, sql)
    actual = rows_of_spark(df)
    assert_same_rows(actual, expected)
