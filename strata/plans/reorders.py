"""Which customers will order again in a quarter."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.tables import RetailTables
from strata.session import materialize

#: Customers with this many order days in a year or more are treated alike.
MOST_DAYS = 20
#: The share of all customers weighs as much as so many customers of a group, so small groups don't swing.
PRIOR_CUSTOMERS = 20


def _between(start: dt.date, first: int, end: int) -> Column:
    """Order days from ``first`` to before ``end``, in months from ``start``."""
    low, high = (F.add_months(F.lit(start), months) for months in (first, end))
    return F.filter("days", lambda d: (d >= low) & (d < high))


def _known_before(customers: DataFrame, start: dt.date) -> DataFrame:
    """Customers who ordered before ``start``: order days in the year before it, and whether they ordered in the quarter from it."""
    known = customers.where(F.exists("days", lambda d: d < F.lit(start)))
    recent = F.least(F.size(_between(start, -12, 0)), F.lit(MOST_DAYS))
    return known.select("CustomerKey", recent.alias("recent"), (F.size(_between(start, 0, 3)) > 0).alias("reordered"))


def reorder_probabilities(customers: DataFrame, quarter: dt.date) -> DataFrame:
    """CustomerKey, reorder_probability and reordered for the quarter from ``quarter`` on.

    ``customers`` has one row per customer with all its order ``days``. Customers are grouped by how many days they ordered on in the year
    before. The probability is the share of such customers who ordered in the same quarter a year ago, which carries the season; days from
    ``quarter`` on don't enter it. Without customers a year ago it is one half.
    """
    past = _known_before(customers, quarter.replace(year=quarter.year - 1))
    groups = {r["recent"]: r for r in past.groupBy("recent").agg(F.count("*").alias("n"), F.count_if("reordered").alias("again")).collect()}
    everyone = sum(r["n"] for r in groups.values())
    share = sum(r["again"] for r in groups.values()) / everyone if everyone else 0.5
    odds = []
    for days in range(MOST_DAYS + 1):
        n, again = (groups[days]["n"], groups[days]["again"]) if days in groups else (0, 0)
        odds.append((again + PRIOR_CUSTOMERS * share) / (n + PRIOR_CUSTOMERS))
    probability = F.element_at(F.array(*map(F.lit, odds)), F.col("recent") + 1)
    return _known_before(customers, quarter).select("CustomerKey", F.lit(quarter).alias("quarter"), probability.alias("reorder_probability"), "reordered")


def customer_reorder_forecast(spark: SparkSession, source: str, next_quarter: dt.date = dt.date(2023, 1, 1), layout: str = "parquet") -> DataFrame:
    """The chance of another order per customer, for the next quarter and for the last one beside what happened."""
    lines = RetailTables(spark, source, layout).sales().where("CustomerKey is not null and OrderDate is not null")
    customers = materialize(lines.groupBy("CustomerKey").agg(F.collect_set("OrderDate").alias("days")))
    months = next_quarter.year * 12 + next_quarter.month - 4
    last = dt.date(months // 12, months % 12 + 1, 1)
    return reduce(DataFrame.unionByName, (
        reorder_probabilities(customers, last),
        reorder_probabilities(customers, next_quarter).withColumn("reordered", F.lit(None).cast("boolean")),
    ))
