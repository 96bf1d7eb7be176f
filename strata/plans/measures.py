"""The nine gold measures of the sales business.

* totalorders: distinct order numbers over all sales lines (exact text).
* totalreturns: return rows that carry a quantity (rows, not units).
* totalrevenue / totalcost: quantity times price (cost) over (line, product row) pairs.
* quantitysold / quantityreturned: units over all lines / returns.
* returnrate: quantityreturned / quantitysold * 100, double precision, rounded to cents.
* totalprofit: revenue minus cost as a difference of the two sums.
* totalcustomers: distinct customer keys on sales lines, known to the customer table or not.

Distinct counts and quantities use the unjoined lines; only money pairs lines with products.
``measures_row`` computes all nine with one aggregate per input: sales (distinct counts and
quantity), sales paired with products (money, pre-aggregated per product key), and returns.
The three one-row results are stacked and folded into one row, so no join is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.combine import combine_on, percent_rate
from strata.operators.pairing import line_totals, profit
from strata.plans.reference_sql import sql_rate, with_tables
from strata.plans.tables import RetailTables

MEASURE_COLUMNS = (
    "totalorders",
    "totalreturns",
    "totalrevenue",
    "quantitysold",
    "quantityreturned",
    "returnrate",
    "totalcost",
    "totalprofit",
    "totalcustomers",
)

# Gold measure table -> its one column.
MEASURE_TABLES = {
    "Total_Orders": "totalorders",
    "Total_Returns": "totalreturns",
    "Total_Revenue": "totalrevenue",
    "Quantity_Sold": "quantitysold",
    "Quantity_Returned": "quantityreturned",
    "Return_Rate": "returnrate",
    "Total_Cost": "totalcost",
    "Total_Profit": "totalprofit",
    "Total_Customers": "totalcustomers",
}


def sales_counts(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.count_distinct("OrderNumber").alias("totalorders"),
        F.count_distinct("CustomerKey").alias("totalcustomers"),
        F.sum("OrderQuantity").alias("quantitysold"),
    )


def sales_money(sales: DataFrame, products: DataFrame) -> DataFrame:
    money = line_totals(sales.select("ProductKey", "OrderQuantity"), products)
    return money.select(F.col("revenue").alias("totalrevenue"), F.col("cost").alias("totalcost"))


def returns_counts(returns: DataFrame) -> DataFrame:
    return returns.agg(
        F.count("ReturnQuantity").alias("totalreturns"),
        F.sum("ReturnQuantity").alias("quantityreturned"),
    )


def finish_measures(parts: DataFrame) -> DataFrame:
    """Derive the rate and profit and order the nine columns."""
    return parts.select(
        F.coalesce("totalorders", F.lit(0)).cast("bigint").alias("totalorders"),
        F.coalesce("totalreturns", F.lit(0)).cast("bigint").alias("totalreturns"),
        F.col("totalrevenue").cast("decimal(31,2)").alias("totalrevenue"),
        F.col("quantitysold").cast("bigint").alias("quantitysold"),
        F.col("quantityreturned").cast("bigint").alias("quantityreturned"),
        percent_rate(F.col("quantityreturned"), F.col("quantitysold")).alias("returnrate"),
        F.col("totalcost").cast("decimal(31,2)").alias("totalcost"),
        profit(F.col("totalrevenue"), F.col("totalcost")).alias("totalprofit"),
        F.coalesce("totalcustomers", F.lit(0)).cast("bigint").alias("totalcustomers"),
    )


def measures_row(sales: DataFrame, products: DataFrame, returns: DataFrame) -> DataFrame:
    """All nine measures as one row (counts 0 and sums NULL on empty input)."""
    parts = combine_on([], sales_counts(sales), sales_money(sales, products), returns_counts(returns))
    return finish_measures(parts)


# Queries -------------------------------------------------------------------------------


def gold_measures(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """All nine gold measures together as one row."""
    t = RetailTables(spark, source, layout)
    return measures_row(t.sales(), t.products(), t.returns())


def total_orders(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    return t.sales().agg(F.count_distinct("OrderNumber").alias("totalorders"))


def total_customers(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    return t.sales().agg(F.count_distinct("CustomerKey").alias("totalcustomers"))


def quantity_sold(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    return t.sales().agg(F.sum("OrderQuantity").cast("bigint").alias("quantitysold"))


def total_returns(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    return t.returns().agg(F.count("ReturnQuantity").alias("totalreturns"))


def quantity_returned(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    return t.returns().agg(F.sum("ReturnQuantity").cast("bigint").alias("quantityreturned"))


def total_revenue(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    return sales_money(t.sales(), t.products()).select("totalrevenue")


def total_cost(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    return sales_money(t.sales(), t.products()).select("totalcost")


def total_profit(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    money = sales_money(t.sales(), t.products())
    return money.select(profit(F.col("totalrevenue"), F.col("totalcost")).alias("totalprofit"))


def return_rate(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    t = RetailTables(spark, source, layout)
    sold = t.sales().agg(F.sum("OrderQuantity").alias("quantitysold"))
    returned = t.returns().agg(F.sum("ReturnQuantity").alias("quantityreturned"))
    both = combine_on([], sold, returned)
    return both.select(percent_rate(F.col("quantityreturned"), F.col("quantitysold")).alias("returnrate"))


# Reference SQL -------------------------------------------------------------------------

_PAIRS = "sales s JOIN products p ON s.ProductKey = p.ProductKey"

TOTAL_ORDERS_SQL = f"""{with_tables('sales')}
SELECT CAST(count(DISTINCT OrderNumber) AS BIGINT) AS totalorders FROM sales"""

TOTAL_CUSTOMERS_SQL = f"""{with_tables('sales')}
SELECT CAST(count(DISTINCT CustomerKey) AS BIGINT) AS totalcustomers FROM sales"""

QUANTITY_SOLD_SQL = f"""{with_tables('sales')}
SELECT CAST(sum(OrderQuantity) AS BIGINT) AS quantitysold FROM sales"""

TOTAL_RETURNS_SQL = f"""{with_tables('returns')}
SELECT CAST(count(ReturnQuantity) AS BIGINT) AS totalreturns FROM returns"""

QUANTITY_RETURNED_SQL = f"""{with_tables('returns')}
SELECT CAST(sum(ReturnQuantity) AS BIGINT) AS quantityreturned FROM returns"""

TOTAL_REVENUE_SQL = f"""{with_tables('sales', 'products')}
SELECT CAST(sum(s.OrderQuantity * p.ProductPrice) AS DECIMAL(31,2)) AS totalrevenue FROM {_PAIRS}"""

TOTAL_COST_SQL = f"""{with_tables('sales', 'products')}
SELECT CAST(sum(s.OrderQuantity * p.ProductCost) AS DECIMAL(31,2)) AS totalcost FROM {_PAIRS}"""

TOTAL_PROFIT_SQL = f"""{with_tables('sales', 'products')}
SELECT CAST(CAST(sum(s.OrderQuantity * p.ProductPrice) AS DECIMAL(31,2))
          - CAST(sum(s.OrderQuantity * p.ProductCost) AS DECIMAL(31,2)) AS DECIMAL(32,2)) AS totalprofit
FROM {_PAIRS}"""

RETURN_RATE_SQL = f"""{with_tables('sales', 'returns')}
SELECT {sql_rate('(SELECT sum(ReturnQuantity) FROM returns)', '(SELECT sum(OrderQuantity) FROM sales)')}
       AS returnrate"""

GOLD_MEASURES_SQL = f"""{with_tables('sales', 'products', 'returns')},
counts AS (SELECT count(DISTINCT OrderNumber) AS o, count(DISTINCT CustomerKey) AS c, sum(OrderQuantity) AS q
           FROM sales),
money AS (SELECT CAST(sum(s.OrderQuantity * p.ProductPrice) AS DECIMAL(31,2)) AS r,
                 CAST(sum(s.OrderQuantity * p.ProductCost) AS DECIMAL(31,2)) AS k FROM {_PAIRS}),
ret AS (SELECT count(ReturnQuantity) AS n, sum(ReturnQuantity) AS rq FROM returns)
SELECT CAST(o AS BIGINT) AS totalorders, CAST(n AS BIGINT) AS totalreturns, r AS totalrevenue,
       CAST(q AS BIGINT) AS quantitysold, CAST(rq AS BIGINT) AS quantityreturned,
       {sql_rate('rq', 'q')} AS returnrate, k AS totalcost, CAST(r - k AS DECIMAL(32,2)) AS totalprofit,
       CAST(c AS BIGINT) AS totalcustomers
FROM counts, money, ret"""
