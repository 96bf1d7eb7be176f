"""Where products are heading: units expected in the next quarter, and the month in which a return rate changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import start_of_month
from strata.operators.combine import percent_rate
from strata.plans.reference_sql import sql_month, sql_rate, with_tables
from strata.plans.tables import RetailTables
from strata.session import materialize

#: Months from which a product's share of all units is taken.
SHARE_MONTHS = 24
#: Scores this close count as equal.
SAME_SCORE = 1e-6


def _months_later(day: dt.date, months: int) -> dt.date:
    years, month = divmod(day.month - 1 + months, 12)
    return dt.date(day.year + years, month + 1, 1)


def forecast_units(monthly: DataFrame, start: dt.date, months: int = 3) -> DataFrame:
    """Expected units per product for the ``months`` from ``start`` on, from the months before it alone.

    ``monthly`` has ProductKey, month and units. What all products together sold in the same month a year ago is raised by the growth of
    the last quarter over the year before, and shared out by each product's part in the last two years. A product's own figures for one month are too small to
    repeat; its share is steadier. Products without earlier units get 0.
    """
    units = F.greatest(F.col("units"), F.lit(0))
    between = lambda first, end: F.coalesce(F.sum(F.when((F.col("month") >= _months_later(start, first)) & (F.col("month") < _months_later(start, end)), units)), F.lit(0))
    last_year = [between(i - 12, i - 11).alias(f"m{i}") for i in range(months)]
    known = monthly.agg(between(-3, 0).alias("recent"), between(-15, -12).alias("earlier"), between(-SHARE_MONTHS, 0).alias("all"), *last_year).first()
    growth = known["recent"] / known["earlier"] if known["earlier"] else 1.0
    expected = [known[f"m{i}"] * growth if known[f"m{i}"] else known["recent"] / 3 for i in range(months)]
    shares = monthly.groupBy("ProductKey").agg((between(-SHARE_MONTHS, 0) / F.lit(float(known["all"] or 1))).alias("share"))
    each = F.array(*(F.struct(F.lit(_months_later(start, i)).alias("month"), F.lit(float(total)).alias("total")) for i, total in enumerate(expected)))
    return shares.select("ProductKey", "share", F.explode(each).alias("x")).select("ProductKey", "x.month", (F.col("share") * F.col("x.total")).alias("forecast_units"))


def product_demand_forecast(spark: SparkSession, source: str, next_quarter: dt.date = dt.date(2023, 1, 1), layout: str = "parquet") -> DataFrame:
    """Units expected per product and month of the next quarter, and of the quarter before it beside what was sold then."""
    lines = RetailTables(spark, source, layout).sales().where("ProductKey is not null and OrderDate is not null")
    monthly = lines.groupBy("ProductKey", start_of_month(F.col("OrderDate")).alias("month")).agg(F.coalesce(F.sum("OrderQuantity"), F.lit(0)).alias("units"))
    monthly = materialize(monthly)
    forecasts = reduce(DataFrame.unionByName, (forecast_units(monthly, start) for start in (_months_later(next_quarter, -3), next_quarter)))
    past = F.when(F.col("month") < next_quarter, F.coalesce("units", F.lit(0)))
    return forecasts.join(monthly, ["ProductKey", "month"], "left").select("ProductKey", "month", "forecast_units", past.cast("long").alias("actual_units"))


def _weighted_log(part: Column, of: Column) -> Column:
    """part * ln(part / of), which is 0 where part is 0."""
    return F.when(part == 0, F.lit(0.0)).otherwise(part * F.ln(part / of))


def return_rate_shifts(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """The month from which each product's return rate differs most clearly from before, with both rates.

    Every month is tried as the border. The score compares how well two rates explain the returns with how well one does. Units are summed per
    product and month first, so a product has at most one row per month of trading.
    """
    t = RetailTables(spark, source, layout)
    sales, nothing = t.sales(), F.lit(0).cast("long")
    last = sales.agg(F.max("OrderDate")).first()[0]
    sold = sales.where("ProductKey is not null and OrderDate is not null and OrderQuantity is not null")
    sold = sold.groupBy("ProductKey", start_of_month(F.col("OrderDate")).alias("month")).agg(F.sum("OrderQuantity").alias("sold"), nothing.alias("returned"))
    returned = t.returns().where("ProductKey is not null and ReturnQuantity is not null").where(F.col("ReturnDate") <= F.lit(last))
    returned = returned.groupBy("ProductKey", start_of_month(F.col("ReturnDate")).alias("month")).agg(nothing.alias("sold"), F.sum("ReturnQuantity").alias("returned"))
    months = sold.unionByName(returned).groupBy("ProductKey", "month").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))

    product = Window.partitionBy("ProductKey")
    before = product.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = {name: F.coalesce(F.sum(c).over(w), F.lit(0)) for name, c, w in (("s", "sold", before), ("r", "returned", before), ("all_s", "sold", product), ("all_r", "returned", product))}
    tried = months.withColumns(sums).withColumns({"s2": F.col("all_s") - F.col("s"), "r2": F.col("all_r") - F.col("r")})
    tried = tried.where("all_r > 0 and s > 0 and s2 > 0 and r >= 0 and r2 >= 0")
    score = _weighted_log(F.col("r"), F.col("s")) + _weighted_log(F.col("r2"), F.col("s2")) - _weighted_log(F.col("all_r"), F.col("all_s"))
    tried = tried.withColumn("score", score).withColumn("best", F.max("score").over(product)).where(F.col("score") >= F.col("best") - SAME_SCORE)
    first = tried.groupBy("ProductKey").agg(F.min(F.struct("month", "score", "s", "r", "s2", "r2")).alias("x")).select("ProductKey", "x.*")
    return first.select(
        "ProductKey", F.col("month").alias("shift_month"), "score",
        percent_rate(F.col("r"), F.col("s")).alias("returnrate_before"), percent_rate(F.col("r2"), F.col("s2")).alias("returnrate_after"),
    )


RETURN_RATE_SHIFTS_SQL = f"""{with_tables('sales', 'returns')},
u AS (SELECT ProductKey, {sql_month('OrderDate')} AS month, OrderQuantity AS sold, 0 AS returned FROM sales
      WHERE ProductKey IS NOT NULL AND OrderDate IS NOT NULL AND OrderQuantity IS NOT NULL
      UNION ALL
      SELECT ProductKey, {sql_month('ReturnDate')}, 0, ReturnQuantity FROM returns
      WHERE ProductKey IS NOT NULL AND ReturnQuantity IS NOT NULL AND ReturnDate <= (SELECT max(OrderDate) FROM sales)),
m AS (SELECT DISTINCT ProductKey, month FROM u),
t AS (SELECT m.ProductKey, m.month, sum(sold) FILTER (u.month < m.month) AS s, sum(returned) FILTER (u.month < m.month) AS r,
             sum(sold) FILTER (u.month >= m.month) AS s2, sum(returned) FILTER (u.month >= m.month) AS r2
      FROM m JOIN u USING (ProductKey) GROUP BY ALL),
c AS (SELECT *, CASE WHEN r = 0 THEN 0 ELSE r * ln(r / s) END + CASE WHEN r2 = 0 THEN 0 ELSE r2 * ln(r2 / s2) END
                - (r + r2) * ln((r + r2) / (s + s2)) AS score
      FROM (SELECT * FROM t WHERE s > 0 AND s2 > 0 AND r >= 0 AND r2 >= 0 AND r + r2 > 0)),
b AS (SELECT ProductKey, max(score) AS best FROM c GROUP BY 1),
f AS (SELECT ProductKey, min(month) AS month FROM c JOIN b USING (ProductKey) WHERE score >= best - {SAME_SCORE} GROUP BY 1)
SELECT ProductKey, month AS shift_month, score, {sql_rate('r', 's')} AS returnrate_before, {sql_rate('r2', 's2')} AS returnrate_after
FROM f JOIN c USING (ProductKey, month)"""
