"""What is bought together and what is bought next: pairs of products within orders, and sequences over a customer's orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.reference_sql import with_tables
from strata.plans.tables import RetailTables
from strata.session import materialize


def products_bought_together(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Every two products found in the same order: how often, and how much more often than chance.

    Each order lists its distinct products once, and each product is counted with itself and those after it. The
    counts with itself are the orders per product, so the lines are read and shuffled once. A best seller's pairs are summed before they
    move.
    """
    lines = RetailTables(spark, source, layout).sales().where("OrderNumber is not null and ProductKey is not null")
    orders = lines.groupBy("OrderNumber").agg(F.sort_array(F.collect_set("ProductKey")).alias("held"))
    first = orders.select("held", F.posexplode("held").alias("at", "product_1"))
    pairs = first.select("at", "product_1", F.explode(F.slice("held", F.col("at") + 1, F.size("held"))).alias("product_2"))
    counted = materialize(pairs.groupBy("product_1", "product_2").agg(F.count(F.lit(1)).alias("orders_together"), F.count_if(F.col("at") == 0).alias("firsts")))

    alone = counted.where("product_1 = product_2")
    total = alone.agg(F.sum("firsts")).first()[0] or 0  # every order has one first product
    of = lambda n: alone.select(F.col("product_1").alias(f"product_{n}"), F.col("orders_together").alias(f"orders_{n}"))
    both = counted.where("product_1 < product_2").drop("firsts").join(of(1), "product_1").join(of(2), "product_2")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders_1").cast("double") * F.col("orders_2"))
    return both.select("product_1", "product_2", "orders_together", "orders_1", "orders_2", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{with_tables('sales')},
b AS (SELECT DISTINCT OrderNumber, ProductKey FROM sales WHERE OrderNumber IS NOT NULL AND ProductKey IS NOT NULL),
o AS (SELECT ProductKey, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.ProductKey AS product_1, y.ProductKey AS product_2, count(*) AS orders_together
      FROM b x JOIN b y ON x.OrderNumber = y.OrderNumber AND x.ProductKey < y.ProductKey GROUP BY ALL)
SELECT product_1, product_2, orders_together, f.orders AS orders_1, s.orders AS orders_2,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT OrderNumber) FROM b) / (CAST(f.orders AS DOUBLE) * s.orders) AS lift
FROM p JOIN o f ON f.ProductKey = product_1 JOIN o s ON s.ProductKey = product_2"""


def frequent_sequences(sales: DataFrame, percent: int = 2) -> DataFrame:
    """Sequences of two or more products that at least ``percent`` % of customers bought on successive days.

    Sequences grow by one product at a time. Of each customer only the earliest day on which a sequence can be complete is kept, since whatever
    follows a later day follows that one too. A customer's sequence is only extended by products that they also bought after it without its first product,
    and only if both are frequent: longer sequences never have more followers.
    """
    lines = sales.where("CustomerKey is not null and ProductKey is not null and OrderDate is not null")
    bought = materialize(lines.groupBy("CustomerKey", "ProductKey").agg(F.sort_array(F.collect_set("OrderDate")).alias("days")))
    customers = bought.select("CustomerKey").distinct().count()
    frequent = F.col("customers") * 100 >= F.lit(percent * customers)
    buyers = materialize(bought.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("customers")).where(frequent))
    bought = materialize(bought.join(buyers.select("ProductKey"), "ProductKey", "left_semi"))

    known = buyers.select(F.array("ProductKey").alias("products"), "customers")
    reached = bought.select("CustomerKey", F.array("ProductKey").alias("products"), F.get("days", F.lit(0)).alias("day"))
    steps = reached.join(bought, "CustomerKey")
    longer, later = F.concat("products", F.array("ProductKey")), F.get(F.filter("days", lambda d: d > F.col("day")), F.lit(0))
    levels = [known.limit(0).withColumn("next_share", F.lit(0.0))]
    while True:
        grown = steps.select("CustomerKey", "products", "ProductKey", later.alias("day")).where("day is not null")
        counted = materialize(grown.groupBy("products", "ProductKey").agg(F.count(F.lit(1)).alias("customers")).where(frequent))
        if counted.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        share = F.col("customers") / F.col("before")
        levels.append(counted.join(known.withColumnRenamed("customers", "before"), "products").select(longer.alias("products"), "customers", share.alias("next_share")))
        reached = materialize(grown.join(counted.drop("customers"), ["products", "ProductKey"], "left_semi").select("CustomerKey", longer.alias("products"), "day"))
        known = counted.select(longer.alias("products"), "customers")
        # whoever follows a longer sequence also follows it without its first product
        most = F.size("products") - 1
        ends = reached.select("CustomerKey", F.slice("products", F.lit(1), most).alias("middle"), F.element_at("products", -1).alias("ProductKey"))
        steps = reached.withColumn("middle", F.slice("products", F.lit(2), most)).join(ends, ["CustomerKey", "middle"]).join(bought, ["CustomerKey", "ProductKey"])


def purchase_sequences(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Products that customers buy one after another, with the share of those who got that far and bought the last one."""
    return frequent_sequences(RetailTables(spark, source, layout).sales())
