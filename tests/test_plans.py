"""Physical plans: pruned and pushed-down scans, no Python in the hot path, no needless shuffles."""

from __future__ import annotations

from conftest import data_dir
from strata.plans import measures, reports, silver_views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_tables_do_not_shuffle(spark):
    folder = data_dir("sf0.001")
    for query in (silver_views.silver_sales, silver_views.silver_product, silver_views.silver_customer,
                  silver_views.silver_returns, silver_views.silver_calendar):
        plan = _plan(query(spark, folder))
        assert "Exchange" not in plan, query.__name__
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_measures_read_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    plan = _plan(measures.total_revenue(spark, folder))
    assert "ReadSchema: struct<ProductKey:bigint,OrderQuantity:string>" in plan
    assert "ProductName" not in plan and "OrderNumber" not in plan
    assert "PythonUDF" not in plan


def test_filters_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    plan = _plan(reports.products_never_sold(spark, folder))
    assert "PushedFilters: [IsNotNull(ProductKey)]" in plan


def test_sales_are_aggregated_per_product_before_the_product_join(spark):
    folder = data_dir("sf0.001")
    for query in (measures.total_revenue, reports.monthly_measures, reports.measures_by_category):
        lines = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        # Some join on ProductKey takes, as its first child, an aggregate grouped by ProductKey.
        pre_aggregated = [
            below
            for line, below in zip(lines, lines[1:])
            if "Join " in line and "ProductKey" in line and "Aggregate [" in below
            and "ProductKey" in below.split("Aggregate [", 1)[1].split("]", 1)[0]
        ]
        assert pre_aggregated, query.__name__
