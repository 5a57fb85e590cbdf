"""Every query that has a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import quarry.plans
from tests.compare import assert_same


def _cases():
    out = []
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize(("query", "sql"), _cases())
def test_query_matches_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sf001, sql) >= 0
