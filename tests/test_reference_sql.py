"""Every query with reference SQL returns exactly what DuckDB returns for that SQL.

Runs on the smallest shared scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from conftest import assert_same_rows, data_dir

MODULES = (
    "strata.plans.silver_views",
    "strata.plans.measures",
    "strata.plans.reports",
    "strata.plans.quality",
    "strata.plans.matching",
    "strata.plans.baskets",
    "strata.plans.customer_value",
    "strata.plans.trends",
    "strata.plans.persons",
    "strata.plans.repair",
)


def _pairs():
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and getattr(getattr(module, attr[: -len("_SQL")].lower(), None), "__module__", None) == name:
                query = attr[: -len("_SQL")].lower()
                yield pytest.param(module, query, id=query)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", list(_pairs()))
def test_query_matches_reference_sql(spark, scale, module, query):
    folder = data_dir(scale)
    df = getattr(module, query)(spark, folder)
    assert_same_rows(df, folder, getattr(module, query.upper() + "_SQL"))
