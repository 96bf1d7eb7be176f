"""Attributing each returned unit to the sales line it most plausibly undoes.

Returns are not linked to orders, so returned units are matched to the latest units of the same
product sold in the same territory on or before the return date that no earlier return took back
(on one day, those of the greatest order number, then line item, go first). A line never gets back
more than it sold, and every returned unit is counted once. With that link, returned units and
money can be netted off per order or per customer.

The match works on unit totals first and on rows last:

1. sold and returned units are summed per product, territory and day;
2. per product and territory, each return day takes units from the latest sale days that still
   have some. Sale days that no return can reach, as later sales cover all units still to come back, are left out first,
   so the work grows with the returns, not with the sales. It is done once and written, as several later steps read it;
3. each day's units are laid out in a row, once by sales line and once by the return day that took them, and cut
   wherever either changes; the same again per return day, by return row.

The last step sorts within a product, territory and day, and only lines of days with returned units take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.combine import combine_on
from strata.operators.pairing import TOTAL_TYPE, money_total, priced_lines, product_sums
from strata.plans.reference_sql import with_tables
from strata.plans.tables import RetailTables
from strata.session import materialize

MATCH_KEYS = ("ProductKey", "TerritoryKey")
LINE_FIELDS = ("OrderNumber", "OrderLineItem", "CustomerKey", "OrderDate")


SHARES = "array<struct<return_day: date, return_start: long, sale_day: date, sale_start: long, units: long>>"


def _taken_back(days):
    """Share returned units among sale days, latest first; units left over have no sale day.

    ``days`` lists (day, sold, returned). ``return_start`` and ``sale_start`` count the units of that
    day that were shared out before.
    """
    shares, unreturned = [], []
    for day, sold, returned in sorted(days):
        if sold:
            unreturned.append((day, 0, sold))
        done = 0
        while done < returned and unreturned:
            sale_day, start, left = unreturned.pop()
            units = min(left, returned - done)
            shares.append((day, done, sale_day, start, units))
            done += units
            if units < left:
                unreturned.append((sale_day, start + units, left - units))
        if done < returned:
            shares.append((day, done, None, None, returned - done))
    return shares


def _within_reach(days: DataFrame, keys: list[str]) -> DataFrame:
    """The return days, and the sale days that returns may take units from.

    Units are taken from the latest sales first. So a day is out of reach if the units sold after it, up to the next return, are
    no fewer than all units returned from then on.
    """
    onwards = Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumns({"later": F.sum("sold").over(onwards) - F.col("sold"), "to_return": F.sum("returned").over(onwards)})
    days = days.withColumn("after_return", F.max(F.when(F.col("returned") > 0, F.col("later"))).over(onwards))
    return days.where("returned > 0 or later - after_return < to_return").drop("later", "to_return", "after_return")


def _laid_out(rows: DataFrame, by: list[str], units: str, *order) -> DataFrame:
    """``rows`` with ``start``, the units of the rows before it within ``by``."""
    before = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("start", F.sum(F.col(units).cast("long")).over(before) - F.col(units))


def _overlaps(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Where intervals of both sides overlap: ``by``, start, units, and the two rows as structs.

    Both sides have ``start`` and ``units``; intervals of one side don't overlap each other. Sorting
    the starts of both sides together finds the overlaps without comparing every pair.
    """
    l, r = (F.struct(*(c for c in side.columns if c not in by)) for side in (left, right))
    starts = left.select(*by, "start", l.alias("l")).unionByName(right.select(*by, "start", r.alias("r")), allowMissingColumns=True)
    order = Window.partitionBy(*by).orderBy("start")
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    open_ = starts.select(*by, "start", F.lead("start").over(order).alias("next"), *(F.last(c, ignorenulls=True).over(upto).alias(c) for c in "lr"))
    open_ = open_.where("l is not null and r is not null")
    end = F.least("next", F.col("l.start") + F.col("l.units"), F.col("r.start") + F.col("r.units"))
    return open_.withColumn("units", end - F.col("start")).where("units > 0").drop("next")


def match_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returned units by return row and sales line.

    Each row has the columns of its return, OrderNumber, OrderLineItem, CustomerKey and OrderDate of a
    line that it undoes, ``returned_units``, the units it takes back from that line, and days_to_return. Units
    without a line to undo form a row of their own with NULL line columns, and so does a return
    without a product, territory, date or positive quantity.
    """
    keys = list(MATCH_KEYS)
    lines = sales.where("ProductKey is not null and TerritoryKey is not null and OrderDate is not null and OrderNumber is not null and OrderQuantity > 0")
    usable = F.expr("coalesce(ProductKey is not null and TerritoryKey is not null and ReturnDate is not null and ReturnQuantity > 0, false)")

    nothing = F.lit(0).cast("long")
    sold = lines.select(*keys, F.col("OrderDate").alias("day"), F.col("OrderQuantity").cast("long").alias("sold"), nothing.alias("returned"))
    returned = returns.where(usable).select(*keys, F.col("ReturnDate").alias("day"), nothing.alias("sold"), F.col("ReturnQuantity").cast("long").alias("returned"))
    days = sold.unionByName(returned).groupBy(*keys, "day").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    days = _within_reach(days, keys).groupBy(*keys).agg(F.collect_list(F.struct("day", "sold", "returned")).alias("days"))
    shares = days.select(*keys, F.explode(F.udf(_taken_back, SHARES)("days")).alias("share")).select(*keys, "share.*")
    shares = materialize(shares, "returned-units")

    # Units of each sale day: which line sold them, and which return day took them back.
    taken = shares.where("sale_day is not null").withColumnRenamed("sale_start", "start")
    of_day = [*keys, "sale_day"]
    lines = lines.select(*keys, F.col("OrderDate").alias("sale_day"), *LINE_FIELDS, F.col("OrderQuantity").cast("long").alias("units"))
    lines = lines.join(taken.select(*of_day).distinct(), of_day, "left_semi")
    latest = [F.desc(c) for c in ("OrderNumber", "OrderLineItem", "CustomerKey", "units")]
    undone = _overlaps(_laid_out(lines, of_day, "units", *latest), taken, of_day).select(
        *keys, F.col("r.return_day").alias("ReturnDate"), (F.col("start") - F.col("r.start") + F.col("r.return_start")).alias("start"), "units", *(f"l.{c}" for c in LINE_FIELDS)
    )
    unsold = shares.where("sale_day is null").select(*keys, F.col("return_day").alias("ReturnDate"), F.col("return_start").alias("start"), "units")

    # Units of each return day: which row returned them, and which line they undo.
    of_day = [*keys, "ReturnDate"]
    rows = _laid_out(returns.where(usable).withColumn("units", F.col("ReturnQuantity").cast("long")), of_day, "units", "ReturnQuantity")
    matched = _overlaps(rows, undone.unionByName(unsold, allowMissingColumns=True), of_day)
    matched = matched.select(*(c if c in of_day else f"l.{c}" for c in returns.columns), *(f"r.{c}" for c in LINE_FIELDS), F.col("units").alias("returned_units"))
    rest = returns.where(~usable).withColumn("returned_units", F.col("ReturnQuantity").cast("long"))
    return matched.unionByName(rest, allowMissingColumns=True).withColumn("days_to_return", F.datediff("ReturnDate", "OrderDate"))


def returns_to_sales_matching(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Each return row of return_lines with the sales lines that its units are attributed to."""
    t = RetailTables(spark, source, layout)
    return match_returns(t.sales(), t.returns())


def net_quantity_by_customer(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Units sold and returned per customer, with returns attributed through their matched line.

    Returned units count against the customer of the matched line; returns without a match are
    left out.
    """
    t = RetailTables(spark, source, layout)
    sales = t.sales()
    sold = sales.where(F.col("CustomerKey").isNotNull()).groupBy("CustomerKey").agg(
        F.sum("OrderQuantity").alias("quantitysold")
    )
    matched = match_returns(sales, t.returns()).where(F.col("CustomerKey").isNotNull())
    returned = matched.groupBy("CustomerKey").agg(F.sum("returned_units").alias("quantityreturned"))
    both = combine_on(["CustomerKey"], sold, returned)
    qs = F.coalesce(F.col("quantitysold"), F.lit(0)).cast("bigint")
    qr = F.coalesce(F.col("quantityreturned"), F.lit(0)).cast("bigint")
    return both.select("CustomerKey", qs.alias("quantitysold"), qr.alias("quantityreturned"), (qs - qr).alias("net_quantity"))


def net_revenue_by_order(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Revenue per order net of the returns attributed to it.

    Returned units are priced like sold units: quantity times the summed price of the product
    rows of the returned product key. ``net_revenue`` is revenue minus returned revenue (NULL
    when the order has no revenue); orders without attributed returns keep their revenue.
    """
    t = RetailTables(spark, source, layout)
    sales, products = t.sales(), t.products()
    prices = product_sums(products).select("ProductKey", "price_sum")
    sold = (
        priced_lines(sales.where(F.col("OrderNumber").isNotNull()).select("OrderNumber", "ProductKey", "OrderQuantity"), products)
        .groupBy("OrderNumber")
        .agg(F.sum("OrderQuantity").alias("quantitysold"), money_total(F.col("line_revenue")).alias("totalrevenue"))
    )
    returned = (
        match_returns(sales, t.returns())
        .where(F.col("OrderNumber").isNotNull())
        .join(prices, "ProductKey", "left")
        .groupBy("OrderNumber")
        .agg(
            F.sum("returned_units").alias("quantityreturned"),
            money_total(F.col("returned_units") * F.col("price_sum")).alias("returnedrevenue"),
        )
    )
    both = combine_on(["OrderNumber"], sold, returned)
    returned_money = F.coalesce(F.col("returnedrevenue"), F.lit(0).cast(TOTAL_TYPE))
    return both.select(
        "OrderNumber",
        F.col("quantitysold").cast("bigint").alias("quantitysold"),
        F.coalesce(F.col("quantityreturned"), F.lit(0)).cast("bigint").alias("quantityreturned"),
        F.col("totalrevenue").cast(TOTAL_TYPE).alias("totalrevenue"),
        returned_money.cast(TOTAL_TYPE).alias("returnedrevenue"),
        (F.col("totalrevenue") - returned_money).cast("decimal(32,2)").alias("net_revenue"),
    )


# Sold and returned units one by one: on a pile that sales add to and returns take from, the unit taken from a
# height is the last one put there.
RETURNS_TO_SALES_MATCHING_SQL = f"""{with_tables('sales', 'returns')},
s AS (SELECT *, row_number() OVER () AS id FROM sales
      WHERE ProductKey IS NOT NULL AND TerritoryKey IS NOT NULL AND OrderDate IS NOT NULL AND OrderNumber IS NOT NULL AND OrderQuantity > 0),
r AS (SELECT *, row_number() OVER () AS id,
             coalesce(ProductKey IS NOT NULL AND TerritoryKey IS NOT NULL AND ReturnDate IS NOT NULL AND ReturnQuantity > 0, false) AS usable
      FROM returns),
units AS (
  SELECT ProductKey, TerritoryKey, OrderDate AS day, 1 AS step, id, OrderQuantity AS quantity, OrderNumber, OrderLineItem, CustomerKey,
         unnest(range(OrderQuantity)) AS n FROM s
  UNION ALL
  SELECT ProductKey, TerritoryKey, ReturnDate, -1, id, ReturnQuantity, NULL, NULL, NULL, unnest(range(ReturnQuantity)) FROM r WHERE usable),
walk AS (
  SELECT *, row_number() OVER w AS t, sum(step) OVER w AS total FROM units
  WINDOW w AS (PARTITION BY ProductKey, TerritoryKey ORDER BY day, step DESC, OrderNumber NULLS FIRST, OrderLineItem NULLS FIRST,
               CustomerKey NULLS FIRST, quantity, id, n ROWS UNBOUNDED PRECEDING)),
pile AS (
  SELECT *, total - least(0, min(total) OVER (PARTITION BY ProductKey, TerritoryKey ORDER BY t)) + CASE step WHEN 1 THEN 0 ELSE 1 END AS height
  FROM walk),
pairs AS (
  SELECT step, id, lag(CASE step WHEN 1 THEN id END) OVER (PARTITION BY ProductKey, TerritoryKey, height ORDER BY t) AS sale FROM pile),
counted AS (SELECT id, sale, count(*) AS units FROM pairs WHERE step = -1 GROUP BY ALL)
SELECT r.ReturnDate, r.TerritoryKey, r.ProductKey, r.ReturnQuantity, s.OrderNumber, s.OrderLineItem, s.CustomerKey, s.OrderDate,
       CASE WHEN r.usable THEN c.units ELSE r.ReturnQuantity END AS returned_units, CAST(r.ReturnDate - s.OrderDate AS INTEGER) AS days_to_return
FROM r LEFT JOIN counted c ON r.usable AND c.id = r.id LEFT JOIN s ON s.id = c.sale"""
