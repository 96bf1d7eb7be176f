"""How valuable customers are, and how many of them buy: campaign scores and distinct counts from stored summaries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import start_of_month
from strata.operators.ranks import values_at_ranks
from strata.plans.reference_sql import with_tables_and
from strata.plans.reports import CUSTOMER_REVENUE_SQL, customer_revenue
from strata.plans.tables import RetailTables
from strata.session import materialize, scratch_path
from strata.sources.sinks import read_table, write_table

SCORES = 5
#: Registers of a customer summary, as a power of two: estimates are within 0.8 % two times out of three.
SUMMARY_SIZE = 14


def _above(value: Column, cut: Any) -> Column:
    """Is a value better than ``cut``? NULL is worse than every value."""
    return value.isNotNull() if cut is None else F.coalesce(value > F.lit(cut), F.lit(False))


def customer_segments(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Scores from 1 to 5 per buying customer: how recently, how often and for how much they bought.

    A score tells how many fifths of all customers are strictly worse, so equal values score the same. Instead of ranking every
    customer, the values that part the fifths are looked up.
    """
    columns = {"recency_score": "last_order_date", "frequency_score": "orders", "monetary_score": "totalrevenue"}
    measured = materialize(customer_revenue(spark, source, layout).select("CustomerKey", *columns.values()))
    count = measured.count()
    ranks = sorted({-(-k * count // SCORES) for k in range(1, SCORES)} - {0})
    scores = {}
    for score, column in columns.items():
        cuts = values_at_ranks(measured, column, ranks)
        scores[score] = F.lit(1)
        for k in range(1, SCORES) if count else ():
            scores[score] += _above(F.col(column), cuts[-(-k * count // SCORES)]).cast("int")
    return measured.withColumns(scores)


CUSTOMER_SEGMENTS_SQL = f"""WITH c AS ({CUSTOMER_REVENUE_SQL}),
n AS (SELECT count(*) AS n FROM c)
SELECT CustomerKey, last_order_date, orders, totalrevenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders NULLS FIRST) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY totalrevenue NULLS FIRST) - 1) // n AS INTEGER) AS monetary_score
FROM c, n"""


def summarize_customers(sales: DataFrame) -> DataFrame:
    """One mergeable summary of the customers per order date."""
    known = sales.where("CustomerKey is not null and OrderDate is not null")
    return known.groupBy("OrderDate").agg(F.hll_sketch_agg("CustomerKey", F.lit(SUMMARY_SIZE)).alias("customers"))


def add_late_lines(summaries: DataFrame, late: DataFrame) -> DataFrame:
    """``summaries`` with the customers of sales lines that arrived after they were written."""
    return summaries.unionByName(summarize_customers(late)).groupBy("OrderDate").agg(F.hll_union_agg("customers").alias("customers"))


def customers_by_range(summaries: DataFrame) -> DataFrame:
    """Estimated number of different customers for every span of months, from daily summaries alone.

    Days are merged into months first, so what is compared is bounded by the number of months, however many customers there are.
    """
    months = materialize(summaries.groupBy(start_of_month(F.col("OrderDate")).alias("month")).agg(F.hll_union_agg("customers").alias("customers")))
    first, last = (months.select(F.col("month").alias(name)) for name in ("first_month", "last_month"))
    spans = first.join(last, F.col("first_month") <= F.col("last_month"))
    held = spans.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")))
    merged = held.groupBy("first_month", "last_month").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("first_month", "last_month", F.hll_sketch_estimate("customers").cast("double").alias("customers_estimate"))


def distinct_customers_by_range(spark: SparkSession, source: str, summaries: str | None = None, layout: str = "parquet") -> DataFrame:
    """Write the daily summaries of all sales lines and answer every span of months from them.

    Without ``summaries`` the table goes to a fresh folder under the session's checkpoint folder.
    """
    path = summaries or scratch_path(spark, "customer-summaries")
    write_table(summarize_customers(RetailTables(spark, source, layout).sales()), path)
    return customers_by_range(read_table(spark, path))


EXACT_CUSTOMERS_BY_RANGE = f"""{with_tables_and(('sales',), '''
b AS (SELECT DISTINCT CustomerKey, CAST(date_trunc('month', OrderDate) AS DATE) AS month FROM sales WHERE CustomerKey IS NOT NULL AND OrderDate IS NOT NULL)''', '''
m AS (SELECT DISTINCT month FROM b)''')}
SELECT f.month AS first_month, l.month AS last_month, count(DISTINCT CustomerKey) AS customers
FROM m f JOIN m l ON f.month <= l.month JOIN b ON b.month BETWEEN f.month AND l.month GROUP BY ALL"""
