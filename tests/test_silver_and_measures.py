"""Silver typing and the gold measures on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_rows import CUSTOMER_SCHEMA, SALES_SCHEMA, customer, line, write_retail
from strata.operators.stacking import LayoutMismatch
from strata.plans import measures, quality, silver_views
from strata.plans.measures import measures_row
from strata.plans.tables import RetailTables


def test_measures_worked_example(spark, scratch):
    source = write_retail(spark, scratch)
    row = measures.gold_measures(spark, source).first().asDict()
    assert row == {
        "totalorders": 3,
        "totalreturns": 2,
        "totalrevenue": Decimal("70.00"),
        "quantitysold": 17,
        "quantityreturned": 3,
        "returnrate": Decimal("17.65"),
        "totalcost": Decimal("20.03"),
        "totalprofit": Decimal("49.97"),
        "totalcustomers": 3,
    }
    single = {
        "totalorders": measures.total_orders, "totalreturns": measures.total_returns,
        "totalrevenue": measures.total_revenue, "quantitysold": measures.quantity_sold,
        "quantityreturned": measures.quantity_returned, "returnrate": measures.return_rate,
        "totalcost": measures.total_cost, "totalprofit": measures.total_profit,
        "totalcustomers": measures.total_customers,
    }
    for column, query in single.items():
        df = query(spark, source)
        assert df.columns == [column]
        assert df.first()[0] == row[column], column


def test_measures_types(spark, scratch):
    source = write_retail(spark, scratch)
    types = dict(measures.gold_measures(spark, source).dtypes)
    assert types == {
        "totalorders": "bigint", "totalreturns": "bigint", "totalrevenue": "decimal(31,2)",
        "quantitysold": "bigint", "quantityreturned": "bigint", "returnrate": "decimal(10,2)",
        "totalcost": "decimal(31,2)", "totalprofit": "decimal(32,2)", "totalcustomers": "bigint",
    }


def test_measures_on_empty_input(spark, scratch):
    source = write_retail(
        spark, scratch, sales_files={"order_lines_2020": [], "order_lines_2021": [], "order_lines_2022": []}, returns=[]
    )
    row = measures.gold_measures(spark, source).first().asDict()
    assert row["totalorders"] == 0 and row["totalcustomers"] == 0 and row["totalreturns"] == 0
    assert row["totalrevenue"] is None and row["quantitysold"] is None and row["returnrate"] is None


def test_zero_units_sold_gives_null_rate(spark, scratch):
    source = write_retail(
        spark, scratch,
        sales_files={"order_lines_2020": [line("SO1", 1, 1, "0")], "order_lines_2021": [], "order_lines_2022": []},
    )
    assert measures.return_rate(spark, source).first()[0] is None


def test_profit_is_a_difference_of_sums(spark, scratch):
    # Product 2 has a price but no cost: it adds to revenue only.
    source = write_retail(spark, scratch)
    assert measures.total_profit(spark, source).first()[0] == Decimal("49.97")


def test_customer_cleaning_order(spark, scratch):
    # Made-up customers, one per cleaning rule.
    rows = [
        customer(100, birth="1980-02-29"),
        customer(101, prefix=None),
        (None, "MR.", "CY", "NG", "1990-01-01", "S", "M", "x@mail.example", "70000", "0", "B", "Clerical", "Y"),
        customer(102, birth="unknown"),
        customer(103, income="$90,000"),
        customer(104, income=None),
        customer(105, income="90000.00", first=" Zoë "),
    ]
    source = write_retail(spark, scratch, customers=rows)
    kept = {r.CustomerKey: r for r in silver_views.silver_customer(spark, source).collect()}
    assert sorted(kept) == [100, 103, 105]
    assert kept[100].Full_Name == "MR. ANN LEE"
    assert kept[103].AnnualIncome is None
    assert kept[105].AnnualIncome == 90000 and kept[105].Full_Name == "MR.  Zoë  LEE"
    rejects = {r.CustomerKey: r.reject_column for r in quality.customer_rejects(spark, source).collect()}
    assert rejects == {101: "Prefix", None: "CustomerKey", 102: "BirthDate", 104: "AnnualIncome"}
    assert len(rows) == len(kept) + len(rejects)


def test_silver_schemas(spark, scratch):
    source = write_retail(spark, scratch, customers=[customer(100)])
    t = RetailTables(spark, source)
    assert t.products().dtypes[:2] == [("ProductKey", "int"), ("ProductSubcategoryKey", "int")]
    assert dict(t.products().dtypes)["ProductPrice"] == "decimal(10,2)"
    assert t.sales().dtypes == [
        ("OrderDate", "date"), ("StockDate", "date"), ("OrderNumber", "string"), ("ProductKey", "int"),
        ("CustomerKey", "int"), ("TerritoryKey", "int"), ("OrderLineItem", "int"), ("OrderQuantity", "int"),
    ]
    assert t.subcategories().dtypes == [
        ("ProductSubcategoryKey", "string"), ("SubcategoryName", "string"), ("ProductCategoryKey", "string")
    ]
    assert t.subcategories().first().SubcategoryName == "Gravel Frames "
    assert t.customers().columns[-1] == "Full_Name"
    assert dict(t.customers().dtypes)["AnnualIncome"] == "bigint"
    cal = t.calendar().where(F.col("Date") == dt.date(2021, 3, 4)).first()
    assert (cal.Day_Name, cal.Start_of_Year) == ("Thursday", 2021)


def test_sales_stack_keeps_every_row(spark, scratch):
    files = {
        "order_lines_2020": [line("SO1", 1, 1, "1", date="2020-12-31")] * 2,
        "order_lines_2021": [line("SO1", 1, 1, " 2"), line("SO2", 1, 1, "2.0", date="2020-12-30")],
        "order_lines_2022": [line("SO3", 1, 1, "", date="1/5/2022")],
    }
    source = write_retail(spark, scratch, sales_files=files)
    sales = silver_views.silver_sales(spark, source)
    assert sales.count() == 5
    assert sorted((r.OrderQuantity for r in sales.collect()), key=lambda q: (q is None, q)) == [1, 1, 2, 2, None]


def test_sales_files_must_share_layout(spark, scratch):
    source = write_retail(spark, scratch)
    reordered = spark.createDataFrame([line("SO1", 1, 1, "1")], SALES_SCHEMA).select(
        "StockDate", "OrderDate", "OrderNumber", "ProductKey", "CustomerKey", "TerritoryKey", "OrderLineItem", "OrderQuantity"
    )
    reordered.write.mode("overwrite").parquet(f"{scratch}/order_lines_2022.parquet")
    with pytest.raises(LayoutMismatch):
        silver_views.silver_sales(spark, source)


def test_measures_do_not_depend_on_partitioning(spark, scratch):
    source = write_retail(spark, scratch)
    t = RetailTables(spark, source)
    one = measures_row(t.sales().coalesce(1), t.products(), t.returns()).first()
    many = measures_row(t.sales().repartition(7), t.products().repartition(3), t.returns().repartition(5)).first()
    assert one == many


def test_customer_schema_constant_matches_rows(spark):
    assert len(customer(1)) == len(CUSTOMER_SCHEMA.split(","))


def test_measures_identical_with_ansi_off(spark, scratch):
    source = write_retail(spark, scratch)
    ansi_on = measures.gold_measures(spark, source).first()
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert measures.gold_measures(spark, source).first() == ansi_on
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
