"""Pairing sales lines with product rows, the basis of revenue, cost and profit.

A sales line pairs with every product row of its ``ProductKey``; lines whose key is NULL or has
no product row drop out of money totals, and a key held by two product rows counts twice. A
pair's revenue term is ``OrderQuantity * ProductPrice`` (NULL when either factor is NULL), and a
total skips NULL terms, being NULL when no term is left.

Because multiplication distributes over those sums, for any grouping the total over pairs
equals, per ``ProductKey``, (sum of line quantities) times (sum of product prices). Plans use
that identity to aggregate before they join:

* ``product_sums``: one row per product key with its row count and price and cost sums;
* ``line_totals``: lines pre-aggregated per (group, ``ProductKey``) on the map side, joined
  1:1 to ``product_sums`` and summed per group. A hot product key collapses to one row per group
  before any shuffle, so the join carries no skew and moves little data;
* ``pair_totals``: the same when the grouping is on the product side (category, subcategory);
* ``priced_lines``: line-level prices for outputs at line or order grain, where there is nothing
  to pre-aggregate. The lines of one product are
  dealt over ``SALTS`` tasks, so a best seller does not fall to one of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output types of money totals.
TOTAL_TYPE = "decimal(31,2)"
PROFIT_TYPE = "decimal(32,2)"
LINE_MONEY_TYPE = "decimal(21,2)"


#: Tasks that the lines of one product are spread over when they are priced one by one.
SALTS = 16


def product_sums(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per product key (and ``by``): row count and sums of price and cost over its rows."""
    return (
        products.where(F.col("ProductKey").isNotNull())
        .groupBy("ProductKey", *by)
        .agg(
            F.count(F.lit(1)).alias("product_rows"),
            F.sum("ProductPrice").alias("price_sum"),
            F.sum("ProductCost").alias("cost_sum"),
        )
    )


def money_total(values: Column) -> Column:
    return F.sum(values).cast(TOTAL_TYPE)


def profit(revenue: Column, cost: Column) -> Column:
    return (revenue - cost).cast(PROFIT_TYPE)


def line_totals(sales: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group of sales columns ``by``: lines, quantity, revenue and cost.

    ``lines`` and ``quantity`` count every line, matched or not; ``revenue`` and ``cost`` sum over
    (line, product row) pairs. NULL group values form their own group.
    """
    per_key = sales.groupBy(*by, "ProductKey").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("OrderQuantity").alias("quantity_sum"),
    )
    priced = per_key.join(product_sums(products), "ProductKey", "left")
    return priced.groupBy(*by).agg(
        F.sum("line_count").alias("lines"),
        F.sum("quantity_sum").alias("quantity"),
        money_total(F.col("quantity_sum") * F.col("price_sum")).alias("revenue"),
        money_total(F.col("quantity_sum") * F.col("cost_sum")).alias("cost"),
    )


def pair_totals(
    sales: DataFrame,
    products: DataFrame,
    sales_by: Sequence[str] = (),
    product_by: Sequence[str] = (),
) -> DataFrame:
    """Per group over (line, product row) pairs: pair count, quantity over pairs, revenue, cost.

    ``sales_by`` groups on sales columns, ``product_by`` on product columns. Unmatched lines
    drop out; a product key held by two rows counts each of its lines twice.
    """
    per_key = (
        sales.where(F.col("ProductKey").isNotNull())
        .groupBy(*sales_by, "ProductKey")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("OrderQuantity").alias("quantity_sum"))
    )
    paired = per_key.join(product_sums(products, product_by), "ProductKey")
    return paired.groupBy(*sales_by, *product_by).agg(
        F.sum(F.col("line_count") * F.col("product_rows")).alias("pairs"),
        F.sum(F.col("quantity_sum") * F.col("product_rows")).alias("quantity"),
        money_total(F.col("quantity_sum") * F.col("price_sum")).alias("revenue"),
        money_total(F.col("quantity_sum") * F.col("cost_sum")).alias("cost"),
    )


def priced_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line with ``line_revenue`` and ``line_cost`` summed over its product rows.

    One output row per line (the product side is one row per key). The terms are NULL when the
    line has no product row, a NULL quantity, or only NULL prices (costs).
    """
    sums = product_sums(products).select("ProductKey", "price_sum", "cost_sum")
    # A best seller's lines are dealt over SALTS tasks, each with its own copy of the product's sums.
    sums = sums.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64(*(c for c in sales.columns if c != "ProductKey")), F.lit(SALTS)).cast("int")
    return (
        sales.withColumn("salt", salt).join(sums, ["ProductKey", "salt"], "left").drop("salt")
        .withColumn("line_revenue", F.col("OrderQuantity") * F.col("price_sum"))
        .withColumn("line_cost", F.col("OrderQuantity") * F.col("cost_sum"))
        .drop("price_sum", "cost_sum")
    )
